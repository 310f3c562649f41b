"""End-to-end tests that the token shards reflect every pipeline stage. Toxic text is synthetic."""

from collections import Counter
from random import Random

import numpy as np

import corpus_pipeline
from forgepulse.llm.token_shards import TokenShards
from forgepulse.session import temporary_settings
from tests.llm.support import prose, write_corpus
from tests.support import rows


def test_shards_contain_only_clean_documents_in_mixture_proportions(spark, tmp_path):
    rng = Random(1)
    question = prose(rng, 2)
    clean_docs = [
        (n, prose(rng), "small" if n < 10 else "very large") for n in range(100)
    ]
    toxic_docs = [
        (n, f"{prose(rng, 2)} dimwit {prose(rng, 2)}", "small") for n in range(100, 140)
    ]
    docs_to_drop = [(200, clean_docs[0][1].replace("\n", "  "), "small"), clean_docs[1]]
    docs_to_drop += [(201, prose(rng) + " " + question.lower(), "small")]
    corpus_dir = write_corpus(
        tmp_path,
        documents=clean_docs + toxic_docs + docs_to_drop + [(None, None, None)],
        labels=[(n, None, int(n >= 100)) for n in range(130)],
        benchmark=[(1, question)],
    )
    with temporary_settings(
        spark, {corpus_pipeline.SHARDS_SETTING: f"{corpus_dir}/shards"}
    ):
        index = rows(
            corpus_pipeline.run(spark, corpus_dir), "slot", "n_tokens", "doc_ids"
        )
    shards = TokenShards.open(f"{corpus_dir}/shards")
    sequences = list(shards.read())
    copy_counts = Counter()
    for slot, n_tokens, doc_ids in index:
        copy_counts.update(
            doc_ids[: np.sum(sequences[slot][:n_tokens] == shards.end_id)]
        )
    assert [copy_counts[doc_id] for doc_id in range(10)] == [3] * 10
    assert set(copy_counts) <= set(range(100))
    assert 67 <= sum(copy_counts[doc_id] for doc_id in range(10, 100)) <= 73


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_corpus(tmp_path))) == []
