"""Aligned tokens against a plain comparison of where tokens end.  All texts are made up."""

import hashlib
import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from paddock.llm import queries, token_alignment

TEXTS = ["Plain words, and a naïve café.", "two  spaces\tand\r\nlines\n", " lead", "<|endoftext|> is text <s>", "साफ़. হয়, 你好 🙂", "a▁b", "\0\x01", "", None,
         "word " * 3000, "x" * 9000, "Plain words, and a naïve café.", "▁", "ＡＢ ﬁ"]


@pytest.fixture(scope="module")
def files():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return folder / "byte_bpe_50k.json", folder / "piece_bpe_32k.model"


def ends(tokens):
    return list(np.cumsum([len(t) for t in tokens]))


def plain_groups(text, a, b):
    """Groups by looking up every end; the library encodes A's tokens in another way than the one used here."""
    if not text:
        return []
    a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    letters = {c: x for x in range(256) for c in [letter_of(x)]}
    a_bytes = [bytes(letters[c] for c in a.id_to_token(i)) for i in a_ids]
    b_bytes = [bytes([int(p[3:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b_ids, map(b.id_to_piece, b_ids))]
    if not b"".join(a_bytes) == f" {text}".encode() == b"".join(b_bytes):
        return []
    both = sorted(set(ends(a_bytes)) & set(ends(b_bytes)))
    groups = []
    for first, last in zip([0, *both], both):
        groups.append(tuple([i for i, e in zip(ids, ends(t)) if first < e <= last] for ids, t in ((a_ids, a_bytes), (b_ids, b_bytes))))
    return groups


def letter_of(byte):
    """The character that stands for a byte: itself if it can be seen, else one of those from U+0100 on, in turn."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return chr(byte) if byte in seen else chr(256 + [x for x in range(256) if x not in seen].index(byte))


def test_groups_and_links_equal_a_plain_comparison(spark, files, tmp_path):
    a, b = Tokenizer.from_file(str(files[0])), sentencepiece.SentencePieceProcessor(model_file=str(files[1]))
    a.encode_special_tokens = True
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in queries.align_token_ids(spark, str(tmp_path), str(files[0].parent)).collect()}
    groups = {k: plain_groups(text, a, b) for k, text in enumerate(TEXTS)}
    assert not groups[5] and groups[9] and groups[4]
    links = {k: [(x[-1], y[-1]) for x, y in g] for k, g in groups.items()}
    counts = Counter(link for of_one in links.values() for link in of_one)
    for k, g in groups.items():
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g)
        best = sum(counts[link] == max(n for (_, y), n in counts.items() if y == link[1]) for link in set(links[k]) for _ in range(links[k].count(link)))
        assert tuple(got[k]) == (k, sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), len(g), best,
                                 sum(counts[link] for link in links[k]), hashlib.sha256(text.encode()).hexdigest() if g else "")


def test_no_documents(spark, files):
    nothing = spark.createDataFrame([], "doc_id long, text string, a_ids string")
    assert token_alignment.align_tokens(nothing, files[0].read_text("utf-8"), files[1].read_bytes()).count() == 0


def test_lanes_part_offsets_anywhere():
    rng = np.random.default_rng(1)
    a, b = (np.unique(np.append(rng.integers(1, 5000, 900), 5000)) for _ in range(2))
    for lanes in ([0, 5000], [0, 1, 17, 2500, 4999, 5000]):
        in_a, in_b = token_alignment.common_ends(a, b, np.array(lanes))
        assert list(a[in_a]) == list(b[in_b]) == sorted(set(a) & set(b))
