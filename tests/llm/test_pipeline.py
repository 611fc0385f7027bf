from __future__ import annotations

from collections import Counter

import corpus_pipeline
from railtidy.llm.sequence_files import iter_training_batches
from railtidy.sources.scratch import stage
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, apply_random_edits
from tests.llm.test_tokens import BYTES, reference_token_ids
from tests.support import read_rows, write_rows


def test_each_stage_affects_only_targeted_rows(spark, tiny_tables, tmp_path):
    base_docs = read_rows(tiny_tables, "documents").drop_columns("n_chars").to_pylist()
    labels = read_rows(tiny_tables, "labels").to_pylist()
    quality = {row["doc_id"]: row["quality"] for row in labels}
    benchmark_item = read_rows(tiny_tables, "benchmark")["text"][0].as_py()
    good_texts = [
        d["text"]
        for d in base_docs
        if quality.get(d["doc_id"]) and len(d["text"]) > 2000
    ]
    duplicate_text, contaminated_text, text_to_redact = (
        " ".join(reversed(text.split(" "))) for text in good_texts[:3]
    )
    injected_rows = [
        (1001, duplicate_text),
        (1001, duplicate_text),
        (1002, apply_random_edits(duplicate_text, 1, 2)),
        (None, duplicate_text),
        (1003, f"{contaminated_text}\n{apply_random_edits(benchmark_item, 1, 2)}"),
        # Dummy password, not a real credential.
        (1004, f"{text_to_redact} password=correct-horse"),
        (1005, duplicate_text.upper().replace(" ", "!! ")),
    ]
    docs_df = make_documents_df(
        spark,
        [*(tuple(doc.values()) for doc in base_docs), *injected_rows, *EDGE_CASE_ROWS],
    )
    input_dtypes, outputs = docs_df.dtypes, []
    for name, transform in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(transform(spark, docs_df, tiny_tables), name)
        assert docs_df.dtypes == input_dtypes
        outputs.append(docs_df.select("doc_id", "text", "n_chars").collect())

    injected_ids = range(1001, 1006)
    assert [
        sorted(row.doc_id for row in rows if row.doc_id in injected_ids)
        for rows in outputs
    ] == [
        [1001, 1001, 1002, 1003, 1004],
        [1001, 1003, 1004],
        [1001, 1004],
        [1001, 1004],
    ]
    retained_labelled_ids = {row.doc_id for row in outputs[0]} & quality.keys()
    assert (
        len(retained_labelled_ids ^ {doc_id for doc_id in quality if quality[doc_id]})
        <= 2
    )
    assert [row.doc_id for row in outputs[-1] if row.text == duplicate_text] == [1001]
    (redacted,) = (row for row in outputs[-1] if row.doc_id == 1004)
    assert redacted.text.endswith(" password=[REDACTED]") and redacted.n_chars == len(
        redacted.text
    )
    doc_starts_df = corpus_pipeline.pack(
        spark, docs_df, tiny_tables, str(tmp_path)
    ).filter("start = 0")
    assert doc_starts_df.count() == len(outputs[-1])
    batches = iter_training_batches(str(tmp_path / "sequences"), 1024, pad_id=0)
    token_counts = Counter(
        n for batch in batches for n in batch["input_ids"][batch["loss_mask"]]
    )
    expected_tokens = (
        n for row in outputs[-1] for n in [*reference_token_ids(BYTES, row.text), 0]
    )
    assert token_counts == Counter(expected_tokens)


def test_deduplicate_and_decontaminate_handle_edge_case_rows(
    spark, tiny_tables, no_broadcast
):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    assert (
        corpus_pipeline.deduplicate(spark, docs_df, tiny_tables).count()
        == len(EDGE_CASE_ROWS) - 2
    )
    assert corpus_pipeline.decontaminate(spark, docs_df, tiny_tables).count() == len(
        EDGE_CASE_ROWS
    )


def test_handles_empty_input(spark, tiny_tables, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        write_rows(tmp_path, table, read_rows(tiny_tables, table)[:0])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
