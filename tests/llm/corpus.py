"""Small test corpora. All text is synthetic."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    doc variant row spans words node shard slot curve weight part size count found tokens ids scan
    quality kept score window start length block redacted n_words
""".split()


def generate_prose(seed, num_words, vocabulary=5_000):
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)

    def random_word():
        word_id = rng.randrange(vocabulary)
        return "".join("bdfgklmnpt"[int(d)] + "aeiou"[int(d) % 5] for d in str(word_id))

    sentences = (
        [random_word() for _ in range(min(12, num_words - start))]
        for start in range(0, num_words, 12)
    )
    return "\n".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


# Null and duplicate IDs, duplicate rows, and null, empty, blank, non-ASCII and very long texts.
EDGE_CASE_ROWS = [
    (1, None),
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, generate_prose(1, 60)),
    (4, generate_prose(1, 60)),
    (4, generate_prose(2, 60)),
    (5, generate_prose(3, 60)),
    (None, generate_prose(3, 60)),
    (None, None),
    (-6, "\0é😀 漢 '"),
    (7, generate_prose(4, 40_000)),
    (8, "x" * 70_000),
]


def make_documents_df(spark, rows):
    """Build a (doc_id, text) DataFrame with extra columns that collide with internal names."""
    docs = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(2)
    return docs.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def read_texts(data_dir):
    rows = pq.read_table(data_dir / "documents.parquet").to_pylist()
    return dict(sorted((row["doc_id"], row["text"]) for row in rows))


def collect_by_id(df):
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def to_sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))
