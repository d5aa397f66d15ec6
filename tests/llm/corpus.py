"""Small synthetic corpora for tests."""

import random

from pyspark.sql.functions import lit

from remitlake.session import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Output and intermediate column names used by the operators, for testing name collisions.
CONFLICTING_COLUMNS = """_cell _metadata at bucket buckets class copies digest draw entry first group ids kept key label labels
    length locator margin matches n_words node offset piece rejected row row_key score serial shard size slot start
    taken target threshold""".split()


def prose(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{int(rng.paretovariate(0.3)) % 5000}" for _ in range(num_words))


def documents(spark, rows):
    """Create a documents DataFrame from `(doc_id, text[, lang[, source]])` tuples."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return create_local_df(spark, padded_rows, DOCUMENT_SCHEMA).repartition(3)


def add_conflicting_columns(df):
    extra_columns = {
        name: lit(f"own {name}")
        for name in [*CONFLICTING_COLUMNS, "odd.name"]
        if name not in df.columns
    }
    return df.withColumns(extra_columns)


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, " \t\n", "en", "web"),
    (4, "?!", "de", "books"),
    (5, "Ünïcode İ ß 漢字 🙂\x00 text", "de", None),
    (6, prose(1, 300_000), "en", "books"),
    (7, prose(2, 50), "en", "web"),
    (7, prose(2, 50), "en", "web"),
    (7, prose(3, 50), None, "web"),
    (8, prose(2, 50).upper(), "en", "web"),
    (None, prose(4, 20), "fr", "web"),
    (None, None, "fr", "web"),
]
