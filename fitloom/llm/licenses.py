"""Licence detection by hashing normalized text, using only built-in Spark functions.

Normalization lowercases the text, strips copyright lines, list markers, punctuation and whitespace, and
standardizes spelling variants. Documents and catalogue texts are normalized with the same expressions and hash
joined on the SHA-256 digest. Each document is matched in full, to detect licence files, and line by line, to
detect notices embedded in other text. A notice that is only part of a longer sentence does not match.
"""

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm.corpus import broadcast_if_small, select_texts
from fitloom.llm.license_texts import iter_license_texts
from fitloom.workspace import materialize, spread

# Maps spelling variants to their canonical form, both without spaces.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authorise": "authorize",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "isation": "ization",
    "judgement": "judgment",
    "licence": "license",
    "programme": "program",
    "whilst": "while",
}

_INDENT = r"[^\p{L}\p{N}\n©(]*+"
# "Copyright" must be followed by a symbol, a year or a placeholder, since a wrapped line can start with it too.
_COPYRIGHT_LINE = r"(?:copyright[ :]*+(?:\(c\)|©|\d|[<\[{])|©|\(c\) *+\d{4})(?:(?!all rights reserved)[^\n])*+"
_LIST_MARKER = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=[ \t]++[^\d\s])"
_IGNORED_TEXT_PATTERN = rf"(?dm)^{_INDENT}(?:{_COPYRIGHT_LINE}|{_LIST_MARKER})"


def _canonical_lines(text: Column) -> Column:
    """Normalize text to lowercase letters, digits and newlines, dropping copyright lines and list markers."""
    lines = F.replace(
        F.replace(F.lower(text), F.lit("\r"), F.lit("\n")), F.lit("&"), F.lit("and")
    )
    return F.regexp_replace(
        F.regexp_replace(lines, _IGNORED_TEXT_PATTERN, ""), r"[^\p{L}\p{N}\n]++", ""
    )


def _unwrap_lines(lines: Column) -> Column:
    """Concatenate the lines and remove "all rights reserved", which counts as part of the copyright line."""
    return F.replace(F.replace(lines, F.lit("\n")), F.lit("allrightsreserved"))


def _digest(wording: Column) -> Column:
    normalized = reduce(
        lambda text, pair: F.replace(text, *map(F.lit, pair)),
        EQUIVALENT_SPELLINGS.items(),
        wording,
    )
    return F.sha2(normalized, 256)


def build_default_catalogue(spark: SparkSession) -> DataFrame:
    """Return the built-in licence catalogue, with columns ``license_id`` and ``text``."""
    pairs = F.from_json(
        F.lit(json.dumps(list(iter_license_texts()))), "array<array<string>>"
    )
    return (
        spark.range(1)
        .select(F.explode(pairs).alias("pair"))
        .selectExpr("pair[0] AS license_id", "pair[1] AS text")
    )


def read_catalogue(spark: SparkSession, directory: str) -> DataFrame:
    """Read a catalogue from a directory with one file per licence, named by its id with an optional ".txt"."""
    license_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "").alias(
        "license_id"
    )
    return spark.read.text(directory, wholetext=True).select(
        license_id, F.col("value").alias("text")
    )


def _group_licenses_by_digest(catalogue: DataFrame) -> DataFrame:
    """Group licence ids by digest, ignoring catalogue texts with no letters or digits."""
    lines = catalogue.select(
        "license_id", _canonical_lines(F.col("text")).alias("lines")
    ).dropna()
    wording = F.coalesce(
        F.nullif(_unwrap_lines(F.col("lines")), F.lit("")),
        F.replace("lines", F.lit("\n")),
    )
    non_empty = lines.select("license_id", wording.alias("wording")).filter(
        "wording != ''"
    )
    return non_empty.groupBy(_digest(F.col("wording")).alias("digest")).agg(
        F.collect_set("license_id").alias("found")
    )


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Detect licences, returning ``doc_id``, ``digest``, sorted ``licenses`` and ``is_license`` per document.

    ``is_license`` is true if the full text matches a catalogue entry, in which case line matches are ignored.
    ``catalogue`` has columns ``license_id`` and ``text``, and defaults to ``build_default_catalogue``. A null or
    empty text has no licences and the digest of the empty string. Rows are deduplicated by id (including null)
    and normalized text.
    """
    catalogue = (
        build_default_catalogue(docs.sparkSession) if catalogue is None else catalogue
    )
    lookup = broadcast_if_small(
        materialize(_group_licenses_by_digest(catalogue), "licenses"), row_bytes=160
    )

    df = spread(select_texts(docs)).select(
        "doc_id", _canonical_lines(F.col("text")).alias("lines")
    )
    doc_digest = _digest(_unwrap_lines(F.col("lines")))
    df = df.select(
        "doc_id",
        doc_digest.alias("whole"),
        F.transform(F.split("lines", "\n"), _digest).alias("by_line"),
    )
    digests = df.select(
        "doc_id",
        "whole",
        F.explode(F.array_append("by_line", F.col("whole"))).alias("digest"),
    )
    is_doc_digest = F.col("digest") == F.col("whole")
    matches = digests.join(lookup, "digest", "left").filter(
        is_doc_digest | F.col("found").isNotNull()
    )
    doc_matches = matches.groupBy("doc_id", F.col("whole").alias("digest")).agg(
        F.array_distinct(F.flatten(F.collect_set("found"))).alias("anywhere"),
        F.get(F.collect_set(F.when(is_doc_digest, F.col("found"))), 0).alias(
            "as_whole"
        ),
    )
    licenses = F.sort_array(F.coalesce("as_whole", "anywhere")).alias("licenses")
    return doc_matches.select(
        "doc_id", "digest", licenses, F.col("as_whole").isNotNull().alias("is_license")
    )
