"""The corpus pipeline end to end over the smallest tables."""

import os

import corpus_pipeline
from salesmart.sources.tables import read_table


def test_every_stage_keeps_the_columns_and_the_run_encodes_what_is_left(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = read_table(spark, folder, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
    rows = corpus_pipeline.run(spark, folder).orderBy("start").collect()
    assert 0 < len(rows) < docs.count() and len({r.doc_id for r in rows}) == len(rows)
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(len(rows))]
    assert [r.doc_id for r in rows] != sorted(r.doc_id for r in rows)  # the mixed order, not that of the ids
