import random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    build_document_rows,
    generate_text,
    generate_corpus_with_duplicates,
    write_corpus,
)


@pytest.fixture(scope="session")
def tangled_dir(spark, tmp_path_factory) -> str:
    texts = generate_corpus_with_duplicates()
    rng = random.Random(1)
    excerpts = [
        " ".join(text.split()[3 : rng.randint(4, 40)]).upper()
        for text in list(texts.values())[:40]
    ]
    items = [
        *enumerate([*excerpts, *EDGE_CASE_TEXTS, generate_text(rng, 30)]),
        (3, excerpts[0]),
        (3, excerpts[3]),
        (None, "the"),
    ]
    labels = [(doc_id, 1, rng.choice([0, 1, None])) for doc_id in texts]
    data_dir = tmp_path_factory.mktemp("tangled")
    return write_corpus(
        data_dir, documents=build_document_rows(texts), benchmark=items, labels=labels
    )


@pytest.fixture(params=["tangled_dir", "small_dir"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(request.param)
