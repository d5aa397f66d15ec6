"""Detect license texts, notices and mentions by template matching, in a single pass with no shuffle."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    arrow_udf,
    coalesce,
    col,
    lit,
    sort_array,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from remitlake.llm.license_markup import TemplateAutomaton
from remitlake.llm.license_templates import TEMPLATES, LicenseTemplate
from remitlake.llm.words import split_normalized_words, iter_strings

_SCAN_SCHEMA = "n_words long, matches array<struct<label string, kind string, start long, end long, fixed_words long>>"
# A match with this many literal template words scores 0.5.
_HALF_CONFIDENCE_WORDS = 3


def scan_licenses(
    documents_df: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Match every license template against the full `text` of each document.

    Returns one row per input row: `doc_id`, `n_words`, `matches` (`label`, `kind`, word offsets `start`
    and exclusive `end`, `fixed_words`), the matched `labels`, and a `score` in [0, 1) that increases
    with the largest `fixed_words` of any match. Matches from different templates may overlap, and all
    are reported.

    Null or empty text yields no words, no matches, empty labels and a score of 0. Null IDs and duplicate
    rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    automata = [
        (template.label, template.kind, TemplateAutomaton(template.markup))
        for template in templates
    ]
    vocabulary = set().union(*(automaton.mandatory_words for *_, automaton in automata))
    schema = StructType.fromDDL(_SCAN_SCHEMA)

    def scan_text(text: str) -> tuple[int, list[tuple]]:
        words = split_normalized_words(text)
        present_words = vocabulary.intersection(words)
        return len(words), [
            (label, kind, *match)
            for label, kind, automaton in automata
            if automaton.mandatory_words <= present_words
            for match in automaton.find(words)
        ]

    @arrow_udf(schema)
    def scan_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scan_text(text) for text in iter_strings(texts)], to_arrow_type(schema)
        )

    scanned_df = documents_df.select("doc_id", scan_udf("text").alias("scan")).select(
        "doc_id", "scan.*"
    )
    max_fixed_words = coalesce(array_max("matches.fixed_words"), lit(0))
    score = max_fixed_words / (max_fixed_words + _HALF_CONFIDENCE_WORDS)
    return scanned_df.withColumns(
        {"labels": format_labels(col("matches")), "score": score}
    )


def format_labels(matches: Column) -> Column:
    """Return the distinct labels in `matches` as a sorted, comma-separated string."""
    return array_join(sort_array(array_distinct(matches["label"])), ",")
