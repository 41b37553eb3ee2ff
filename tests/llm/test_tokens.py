import os

import pytest

from noema.llm.queries import tokenizer_json
from noema.llm.tokens import count_tokens

TEXTS = [
    None, "", " ", "a", "  two  spaces ", "it's John's 'quoted' don't  'tis", "line\n\n next\t tab", "x<|endoftext|>y <|endoftext|> z",
    "naïve café 日本語 текст", "thin space no break next\u0085line", "\x1c\x1d a\x1f b", "123 4567 8.9 %% ###", " lead", "trail ", "é a",
    "word " * 30_000, "nobreak" * 5_000, "a  b   c\r\n d", " 's 've '",
]


def test_same_counts_as_encoding_whole_texts(spark):
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder with tokenizer files")
    text = tokenizer_json()
    whole = tokenizers.Tokenizer.from_str(text)
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "x"), (3, "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    want = [(i, len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False))) for i, t, _ in rows]
    assert sorted(map(tuple, count_tokens(docs, text).collect()), key=repr) == sorted(want, key=repr)
    assert count_tokens(docs.limit(0), text).count() == 0
