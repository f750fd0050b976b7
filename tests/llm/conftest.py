import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import create_df


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder with the vocabulary files", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def odd_texts() -> dict[int, str | None]:
    """Synthetic edge-case texts: empty, repetitive, duplicate, near-duplicate, very long, and around every limit."""
    rng = random.Random(7)
    vocabulary = [
        "".join(rng.choices("abcdeé€", k=rng.randint(1, 7))) for _ in range(400)
    ]

    def sample_words(n_words: int) -> list[str]:
        return rng.choices(vocabulary, k=n_words)

    def make_near_duplicate(words: list[str], n_edits: int) -> str:
        replacements = dict(
            zip(
                rng.sample(range(len(words)), n_edits),
                sample_words(n_edits),
                strict=True,
            )
        )
        return " ".join(replacements.get(i, word) for i, word in enumerate(words))

    base_doc = sample_words(120)
    shared_passage = sample_words(60)
    long_doc = sample_words(40_000)
    texts = [
        None,
        None,
        "",
        "",
        " \t\r\n",
        "12 34",
        "one",
        "ONE",
        "Äb c",
        "äb c",
        "a b c d",
        "a b c d e",
        "a\0b \0",
    ]
    texts += [
        "x" * 49,
        "x" * 49,
        "x" * 50,
        "x" * 3000,
        "\0" * 70,
        "\0" * 60,
        "é" * 40 + "è",
        "é" * 40 + "ê",
    ]
    texts += [
        "ho " * 19,
        "ho " * 19,
        "ha " * 21,
        "hi ho " * 40,
        "# $ % <b>|</b>",
        "no\u00a0break\u2003here\x1cat all",
    ]
    texts += [
        "line one\nline one\n\n\nline one\r\n \n \nline two\nline two",
        "<|endoftext|> it's 😀😀 日本語です。",
    ]
    texts += [" ".join(base_doc)] * 5 + [
        "\n".join(base_doc),
        " ".join(base_doc).upper(),
        " ".join(base_doc * 2),
    ]
    texts += [make_near_duplicate(base_doc, rng.randint(1, 4)) for _ in range(30)]
    texts += [
        " ".join(
            sample_words(rng.randint(0, 30))
            + shared_passage[rng.randint(0, 45) :]
            + sample_words(5)
        )
        for _ in range(25)
    ]
    texts += [
        " ".join(shared_passage[:n_words]) for n_words in (7, 8, 16, 19, 20, 21, 24, 25)
    ]
    texts += [" ".join(long_doc), make_near_duplicate(long_doc, 60)]
    return dict(
        zip(
            rng.sample([*range(-20, 200), -(2**63), 2**63 - 1], len(texts)),
            texts,
            strict=True,
        )
    )


@pytest.fixture
def odd_documents(spark, odd_texts):
    """The edge-case texts, with extra columns whose names collide with intermediate and output columns."""
    rows = [
        (doc_id, text, "a", "b", "c", "d", "e", "f")
        for doc_id, text in odd_texts.items()
    ]
    colliding_columns = "score string, n_words string, kept string, ids string, spans string, row string"
    return create_df(
        spark, f"doc_id bigint, text string, {colliding_columns}", rows
    ).repartition(3)


@pytest.fixture
def unruly_documents(spark, odd_documents):
    """The edge-case documents plus duplicate rows, duplicate IDs with null text, and one row with a null ID."""
    duplicates_df = odd_documents.filter(odd_documents.doc_id % 3 == 0)
    null_id_df = create_df(spark, "doc_id bigint, text string", [(None, "x" * 80)])
    for extra_df in (duplicates_df, duplicates_df.drop("text"), null_id_df):
        odd_documents = odd_documents.unionByName(extra_df, allowMissingColumns=True)
    return odd_documents


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory, sample_dir) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in ("documents", "labels", "embeddings", "pages"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)
