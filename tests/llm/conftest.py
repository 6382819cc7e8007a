import os

import pytest

DOCUMENT = "doc_id long, text string, lang string, note string"
WORDS = "the cat of a house went to and in river stone that was green under over".split()


@pytest.fixture(scope="session")
def word_bpe():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def docs(spark):
    """Odd rows: null and empty texts, no letters, repeats, a long text, a null id, and a clashing extra column."""
    long_text = " ".join(f"{w}{k % 97}" for k in range(4000) for w in WORDS[:2])
    texts = [None, "", "  \n\t ", "123 !!", "The cat sat. It's 5 o'clock", "The cat sat. It's 5 o'clock", "Straße ÉTÉ Σας <|endoftext|> x",
             "a b c d e f " * 9 + "\n" + "tail\ntail", long_text, "日本語 テスト 😀"]
    rows = [(k, t, "en" if k % 2 else None, "n") for k, t in enumerate(texts)] + [(None, "no id here", "en", None)]
    return spark.createDataFrame(rows, DOCUMENT).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENT)
