"""Tests for corpus-wide counts, with many blocks and buckets per task."""

from collections import Counter

import numpy as np
import pyarrow as pa

from mimicwatch.llm import census
from mimicwatch.llm.arrays import to_list_array
from mimicwatch.llm.texts import split_words
from tests.llm.corpus import make_documents_df, generate_prose


def test_duplicate_documents_count_once_and_do_not_skew_blocks(spark, monkeypatch):
    def extract_keys(chunk):
        hashes = split_words(chunk["text"]).hashes()
        return census.KeyOccurrences(hashes, np.ones(len(hashes), np.int8))

    def lookup_counts(chunk, global_counts):
        words = split_words(chunk["text"])
        counts = to_list_array(words.bounds, global_counts.counts(words.hashes()))
        return pa.record_batch({"doc": chunk["doc"], "counts": counts})

    def size_limited_chunks(block, distinct_chunks=census._distinct_chunks):
        if len(block) > 100:
            raise MemoryError
        return distinct_chunks(block)

    monkeypatch.setattr(census, "BLOCK_BYTES", 10_000)
    monkeypatch.setattr(census, "KEYS_PER_BUCKET", 2_000)
    monkeypatch.setattr(census, "_distinct_chunks", size_limited_chunks)
    texts = {
        doc_id: generate_prose(doc_id, 20, vocabulary=900) for doc_id in range(300)
    }
    docs = make_documents_df(spark, [*texts.items(), *[(0, texts[0])] * 2_000])
    actual = census.map_with_global_counts(
        docs, extract_keys, 6, lookup_counts, "doc long, counts array<long>"
    ).collect()

    counts = Counter(word for text in texts.values() for word in text.split())
    assert sorted(actual) == [
        (doc_id, [counts[w] for w in text.split()]) for doc_id, text in texts.items()
    ]
