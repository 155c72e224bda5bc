"""Mined phrases against counts of every phrase.  All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from paddock.llm import phrases


def count_all(rows, least, most):
    counts, sizes, out = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + 5, len(words)) + 1))
    for lang, c in counts.items():
        found = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= found[p[i:j]]}
        rows = []
        for p in found.keys() - inside:
            score, k = min((1000 * found[p] * sizes[lang] // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -found[p], " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out += [(lang, rank, p.decode(), -a, x, y, sizes[lang], -s) for rank, (s, a, p, x, y) in enumerate(sorted(rows)[:most], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    """Words of a small vocabulary, passages that repeat, a long line without breaks, one word over and over, odd signs."""
    rng = random.Random(7)
    words = ["The", "of", "ÉTÉ", "été", "new", "york", "$$", "\x00", "straße", "a", "b", "c"]
    passage = " ".join(rng.choice(words) for _ in range(300))
    rows = [("".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", "\r"]) for _ in range(80)), rng.choice(["en", "en", "fr", None])) for _ in range(60)]
    return [*rows, *[(f"w{k} {passage} end{k}", "en") for k in range(12)], ("same " * 700, "en"), (None, "en"), ("", "fr"), (" . ", None), ("york", "und"), ("?", "xx")]


@pytest.mark.parametrize("least,most", [(8, 2000), (20, 5)])
def test_phrases_equal_counts_of_every_phrase(spark, texts, least, most):
    docs = spark.createDataFrame([(*r, 1) for r in texts], "text string, lang string, n int").repartition(3)
    got = phrases.mine_phrases(docs, least, most).collect()
    assert sorted(map(tuple, got)) == count_all(texts, least, most)


def test_copies_of_a_passage_share_chunks():
    rng = random.Random(8)
    passage = " ".join(f"w{rng.randrange(500)}" for _ in range(2000))
    chunks, text = phrases.chunks_of(pa.array([f"before {passage}", f"quite another start {passage} and end"]))
    first, second = (set(c for c, t in zip(chunks.to_pylist(), text) if t == k) for k in (0, 1))
    assert len(first & second) >= len(first) - 2 > 10


def test_no_documents(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0
