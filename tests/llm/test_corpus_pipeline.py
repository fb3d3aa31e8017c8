import random
from pathlib import Path

import numpy as np
import pytest

from corpus_pipeline import STAGES, run
from hexloom.sources.scratch import shared_folder, stage
from tests.llm.support import CONFLICTING_COLUMNS, table
from tests.llm.test_bpe import library

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("etaoinshr", k=5)) for _ in range(num_words))


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_applies_every_stage_and_preserves_clean_documents(
    spark, tmp_path, empty
):
    duplicate = random_text(0, 200)
    passage = f"\n{random_text(1, 60)}\n"
    texts = {
        1: None,
        2: "12 34",
        3: "Привет",
        4: duplicate,
        5: duplicate,
        6: f"{duplicate} more",
        7: random_text(2, 900),
        8: "tea",
    }
    texts |= {
        9: f"{random_text(3, 70)}A{passage}B",
        10: f"C{passage}D{random_text(4, 70)}",
    }
    expected = {
        4: duplicate,
        7: texts[7],
        8: "tea",
        9: f"{random_text(3, 70)}AB",
        10: f"CD{random_text(4, 70)}",
    }
    rows = [
        (doc_id, text, "en" if doc_id > 3 else None, None, None)
        for doc_id, text in texts.items()
    ]
    table(spark, [] if empty else rows + rows[6:8], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    staged_before = set(Path(shared_folder(spark)).glob("stage-*"))

    tokens_by_doc = {}
    for piece in run(spark, str(tmp_path)).orderBy("piece").collect():
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.token_ids, "<u4").tolist()
        )
    assert {
        doc_id: library().decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()
    } == ({} if empty else expected)
    assert len(set(Path(shared_folder(spark)).glob("stage-*")) - staged_before) == 1


def test_stages_preserve_long_texts_null_ids_and_all_columns(spark):
    long_text = random_text(5, 60_000)
    null_id_text = random_text(6, 50)
    rows = [
        (1, long_text, "en", "a", 0),
        (None, long_text, None, None, None),
        (None, null_id_text, "en", None, None),
    ]
    docs = input_docs = table(spark, rows, DOCUMENT_SCHEMA)
    for _, transform in STAGES[:-1]:
        docs = stage(transform(spark, docs, ""))
        assert docs.columns == [*input_docs.columns, "lang_pred", "score"]
    assert docs.drop(*CONFLICTING_COLUMNS, "score").orderBy("doc_id").collect() == [
        (*rows[2], "en"),
        (*rows[0], "en"),
    ]
    lengths = dict(
        STAGES[-1][1](spark, docs, "").groupBy("doc_id").sum("length").collect()
    )
    assert lengths == {
        row[0]: len(library().encode(row[1], add_special_tokens=False).ids) + 1
        for row in rows[::2]
    }
