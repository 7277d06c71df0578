"""Model-agnostic jobs for saved models: fine-tuning with full-batch gradient descent, and publishing."""

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from fitloom.models.catalog import get_architecture, load_networks
from fitloom.models.descent import train_full_batch
from fitloom.models.runs import TrainingRun
from fitloom.models.settings import TrainingSettings
from fitloom.models.state import TrainingState
from fitloom.sources.cost_log import RunLog
from fitloom.sources.model_store import ModelStore


def fine_tune(
    examples: DataFrame,
    model: str,
    source_dir: str,
    output_dir: str,
    settings: TrainingSettings,
    stop_after: int | None = None,
) -> DataFrame:
    """Apply ``settings.steps`` full-batch updates to a saved network and return the run log.

    Writes a checkpoint to ``saves`` and flushes pending metrics to ``log`` every ``sync_every`` updates and
    at the end. If ``saves`` already has a completed checkpoint, the run resumes from it, ignoring the source model,
    and gives the same result as an uninterrupted run. ``stop_after`` ends this attempt early, with no extra checkpoint.
    """
    spark = examples.sparkSession
    source_store = ModelStore(spark, source_dir)
    output_store = ModelStore(spark, f"{output_dir}/saves")
    log = RunLog.continued(spark, f"{output_dir}/log", model)
    if resume_checkpoint := output_store.current(model):
        state = TrainingState.restore(
            output_store,
            resume_checkpoint,
            get_architecture(resume_checkpoint),
            settings,
        )
    elif source_checkpoint := source_store.current(model):
        (network,) = load_networks(source_store, [source_checkpoint])
        state = TrainingState.of(network, settings, source_checkpoint.step)
    else:
        return log.read()

    pending_metrics = {}
    with closing(train_full_batch(examples, [TrainingRun(state, settings)])) as updates:
        for n_updates, (progress,) in enumerate(updates):
            completed_steps = progress.state.done
            # Skip the metrics of a restored checkpoint, which were already logged when it was saved.
            if n_updates or not resume_checkpoint:
                pending_metrics |= progress.readings
            if n_updates and (
                completed_steps % settings.sync_every == 0
                or completed_steps == settings.steps
            ):
                log.write(pending_metrics)
                progress.state.save(output_store, model, settings)
                pending_metrics = {}
            if n_updates == stop_after:
                break
    return log.read()


def publish_models(spark: SparkSession, source_dir: str, output_dir: str) -> DataFrame:
    """Copy each model's latest completed checkpoint to a separate store, replacing the previous copy."""
    return ModelStore(spark, source_dir).publish(output_dir).parameters()
