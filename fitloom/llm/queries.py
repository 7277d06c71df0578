"""Predefined corpus queries, each a function of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm.corpus import held_out
from fitloom.llm.exact_dedup import find_exact_duplicates
from fitloom.llm.html_extraction import extract_main_text
from fitloom.llm.jaccard_join import find_similarity_components
from fitloom.llm.language_id import LanguageIdentifier
from fitloom.llm.licenses import scan_licenses
from fitloom.llm.mixing import Mixer, word_count
from fitloom.llm.neighbours import ForestIndex
from fitloom.llm.packing import pack_documents
from fitloom.llm.token_counts import LengthHistogram
from fitloom.llm.toxicity import ToxicityModel
from fitloom.sources.tables import read_table, create_dataframe

# The standard mix cycles through these weights in source order and targets MIX_SIZE_RATIO times the corpus size.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SIZE_RATIO = 1.5
MAX_EPOCHS = 2
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2


def build_standard_mix(docs: DataFrame) -> tuple[Mixer, dict[str | None, float]]:
    """Return a mixer built on word counts per ``source``, and each source's target size in the standard mix."""
    mixer = Mixer.measure(
        docs, F.array("source"), word_count(F.col("text")), MAX_EPOCHS
    )
    weights = dict(zip(mixer.source_sizes, cycle(SOURCE_WEIGHTS)))
    return mixer, mixer.targets(weights, MIX_SIZE_RATIO * mixer.total_size)


def pack_standard_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into standard-length sequences and return the document segments with their token ids."""
    return pack_documents(docs, SEQUENCE_TOKENS, END_OF_DOCUMENT)


def fit_standard_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labels in ``data_dir``, excluding the held-out fold."""
    return ToxicityModel.fit(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~held_out())
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, along with its length in code points."""
    articles = extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return articles.withColumn("n_chars", F.length("text").cast("bigint"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document, with its source's size and target."""
    mixer, targets = build_standard_mix(read_table(spark, data_dir, "documents"))
    totals = [
        ([source], size, targets[source]) for source, size in mixer.source_sizes.items()
    ]
    totals = F.broadcast(
        create_dataframe(
            spark, totals, "sources array<string>, source_size bigint, target double"
        )
    )
    sampled = (
        mixer.select(targets)
        .join(totals, "sources")
        .withColumn("n_copies", F.size("drawn_for"))
    )
    return sampled.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * n_copies AS taken",
        "n_copies",
        "sources[0] AS source",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained when deduplicating on exact text."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents")
    ).withColumnRenamed("digest", "text_sha256")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the held-out fold from training."""
    docs = read_table(spark, data_dir, "documents")
    predictions = LanguageIdentifier.fit(docs.filter(~held_out())).predict(docs)
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, with each length's quantile and the tokens retained at that context limit."""
    return LengthHistogram.of(read_table(spark, data_dir, "documents")).report()


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the known licences declared in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents whose 4-word shingles have a Jaccard similarity of at least 0.85."""
    return find_similarity_components(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document segment's position in the 4,096-token training sequences and a checksum of its ids."""
    segments = pack_standard_sequences(
        read_table(spark, data_dir, "documents")
    ).withColumn("ids_crc32", F.crc32("ids"))
    return segments.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the top 20 inner-product neighbours of each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return ForestIndex.over(vectors).search(vectors.filter("vec_id % 20 = 0"), k=20)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, excluding the held-out fold from training."""
    docs = read_table(spark, data_dir, "documents")
    scores = fit_standard_toxicity_model(docs, data_dir).score(docs)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", held_out().alias("held_out"), "score", predicted)
