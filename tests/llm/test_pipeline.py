import random
import re

import corpus_pipeline
from linegauge.llm.__main__ import main
from linegauge.llm.bpe import decode_tokens
from linegauge.llm.queries import default_vocabulary
from tests.llm.corpora import (
    collect_by_doc_id,
    build_document_rows,
    mutate_text,
    generate_text,
    read_stored_rows,
    write_corpus,
)


def test_output_tokens_reflect_every_pipeline_stage(spark, tmp_path):
    rng = random.Random(15)
    original = generate_text(rng, 200)
    pii_prefix = generate_text(rng, 100)
    question = generate_text(rng, 30)
    long_text = generate_text(rng, 400_000)
    # Synthetic text with a fake email address.
    pii_text = f"{pii_prefix} mail jo.doe@example.org"
    texts = {
        0: original.upper().replace(" ", "!! "),
        1: original,
        2: original,
        3: mutate_text(rng, original, 2),
        4: f"{generate_text(rng, 100)} {question}",
        5: pii_text,
        6: None,
        7: f"{long_text} {question}",
    }
    input_dir = write_corpus(
        tmp_path, documents=build_document_rows(texts), benchmark=[(1, question)]
    )
    tokens_df = corpus_pipeline.run(spark, input_dir)
    decoded = collect_by_doc_id(
        decode_tokens(tokens_df, default_vocabulary()).select("doc_id", "decoded")
    )
    assert (
        decoded.keys() == {1, 5, 7}
        and decoded[1] == (original,)
        and decoded[7] == (texts[7],)
    )
    assert decoded[5] != (pii_text,) and re.fullmatch(
        rf"{re.escape(pii_prefix)} mail \w\w\.\w+@\w+\.org", decoded[5][0]
    )


def test_cli_runs_single_operator(spark, small_dir, tmp_path):
    main(["benchmark_decontamination", small_dir, str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(
        read_stored_rows(small_dir, "documents", "doc_id")
    )
