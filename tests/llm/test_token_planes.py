import uuid
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from quoteflow.llm.token_planes import WordTokens, pack_block, read_token_digests, tokenizer_file, unpack_block, write_tokens
from quoteflow.session import shared_dir


@pytest.mark.parametrize("bits", [False, True])
@pytest.mark.parametrize("n", [1, 7, 8, 1000])
def test_block_round_trip(bits, n):
    ids = np.random.default_rng(n).integers(0, 2**32, n, dtype=np.uint32)
    planes = pack_block(ids, bits)
    assert len(planes) == (32 if bits else 4)
    assert (unpack_block(planes, n) == ids).all()


@pytest.mark.parametrize("bits", [False, True])
def test_files_hold_what_the_tokenizer_gives_for_whole_texts(spark, documents, bits):
    # Made up for the test: odd white space, marks and special tokens.
    texts = [
        "It's the FIRST text, isn't it?\n\tEnd\x0b.", None, "", "  \n ", "Éä ünï 12345 ###$$ ΣΑΣ <|endoftext|>x <|ENDOFTEXT|> A<B <B",
        "word " * 3000, "a b c ́d", "same", "same",
    ]
    rows = [(10 * (len(texts) - k), t) for k, t in enumerate(texts)] + [(10, "same"), (None, "no id")]
    path = f"{shared_dir(spark)}/{uuid.uuid4().hex}"
    write_tokens(documents(rows).repartition(3), path, tokenizer_file(), block_ids=100, bits=bits)
    got = sorted(read_token_digests(spark, path).collect(), key=lambda r: r.start)
    whole = Tokenizer.from_file(tokenizer_file())
    start, want = 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [tuple(r) for r in got] == want


def test_words_of_known_letters_need_only_the_merges():
    tokens, whole = WordTokens(tokenizer_file()), Tokenizer.from_file(tokenizer_file())
    # Made up for the test: letters that change in lower case, that combine, and marks behind them.
    odd = "abcdefghijklmnopqrstuvwxyz éèß ΣΑΣ İ. İx; 각 각! \u1100\u1161\u11a8 e\u0301a. a.. a's. 's, 漢字。"
    encode = lambda text: np.frombuffer(next(tokens.of([text.encode()])), "<u4").tolist()
    assert encode(odd) == whole.encode(odd, add_special_tokens=False).ids
    tokens.tokenizer = None
    plain = "New words, déjè vèrßehen; with marks!"
    assert encode(plain) == whole.encode(plain, add_special_tokens=False).ids


def test_empty_table(spark, documents):
    path = f"{shared_dir(spark)}/{uuid.uuid4().hex}"
    write_tokens(documents([]), path, tokenizer_file())
    assert read_token_digests(spark, path).count() == 0
