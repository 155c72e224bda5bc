"""Personal data in texts: strict patterns, and a conditional random field for other ways of writing it.

The field is a linear chain over the words that hold a digit or an at sign, described by their shapes.  It is
trained from a small labelled table and decoded with the Viterbi algorithm, many chains at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Outside, then the first word and further words of each kind.
OUTSIDE, LABELS = 0, 1 + 2 * len(KINDS)

# The starts that the look-behinds leave out could not begin a match either, since the run before them is part of
# any match; without them a long run would be tried from each of its characters.
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
MARK = re.compile(r"[0-9@]\S*")
DIGIT = re.compile(r"[0-9]")
SHAPES = ((re.compile(r"[^\W\d_]+"), "a"), (re.compile(r"\d{5,}"), "N"))


def passes_luhn(digits: str) -> bool:
    """Whether the check digit at the end is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans that the patterns find: start, place in ``KINDS``, and end, in order."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:  # from each at sign outwards, so that long words cost no more than short ones
        start, domain = at, DOMAIN.match(text, at + 1)
        while domain and start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        if domain and start < at:
            found.append((start, 0, domain.end()))
            free = domain.end()
        at = text.find("@", max(at + 1, free))
    if DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in m[0].split("."))]
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 12 and 12 <= len(digits := "".join(DIGIT.findall(m[0]))) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(DIGIT.findall(m[0])) <= 15]
    return sorted(found)


def shape(word: str) -> str:
    """The word with letters and long numbers made alike."""
    for pattern, short in SHAPES:
        word = pattern.sub(short, word)
    return re.sub(r"\d", "0", word)


def chains(text: str) -> list[list[tuple[int, int]]]:
    """The words with a digit or an at sign, as spans, in runs of neighbours.

    A word without either is outside of all personal data, so the runs can be labelled one by one."""
    out: list[list[tuple[int, int]]] = []
    end = -2
    for m in MARK.finditer(text):
        start = m.start()
        while start > max(end, 0) and not text[start - 1].isspace():
            start -= 1
        if out and text[end:start].isspace() and start - end <= 2:
            out[-1].append((start, m.end()))
        else:
            out.append([(start, m.end())])
        end = m.end()
    return out


def chain_features(text: str, chain: list[tuple[int, int]]) -> list[list[str]]:
    """What describes each word of a chain: its shape and those next to it, digits so far, and the word before."""
    shapes = ["^", *(shape(text[a:b].rstrip(".,;:!?")) for a, b in chain), "$"]
    cue = text[max(0, chain[0][0] - 20):chain[0][0]].split()
    out = []
    for k in range(1, len(shapes) - 1):
        here = shapes[k]
        out.append([f"is {here}", f"after {shapes[k - 1]} {here}", f"before {shapes[k + 1]} {here}", f"zeros {here.count('0')}", f"dots {here.count('.')}",
                    f"at {'@' in here}", f"plus {here[:1]}", f"cue {cue[-1].lower() if cue and k == 1 else ''}"])
    return out


@dataclass
class Tagger:
    """Weights of a linear-chain conditional random field."""

    features: dict[str, int]
    emit: np.ndarray  #: features x labels; the last row is for unknown ones
    step: np.ndarray  #: label x next label
    first: np.ndarray

    def scores(self, described: list[list[list[str]]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Chains padded to one length: features, label scores, and lengths."""
        lengths = np.array([len(c) for c in described])
        index = np.full((len(described), lengths.max(), 8), len(self.emit) - 1)
        for i, chain in enumerate(described):
            index[i, :len(chain)] = [[self.features.get(f, len(self.emit) - 1) for f in word] for word in chain]
        return index, self.emit[index].sum(axis=2), lengths

    def decode(self, described: list[list[list[str]]]) -> list[np.ndarray]:
        """The likeliest labels of each chain, by the Viterbi algorithm over all chains at once."""
        _, scores, lengths = self.scores(described)
        best, back = scores[:, 0] + self.first, np.zeros(scores.shape, np.int8)
        for t in range(1, scores.shape[1]):
            ways = best[:, :, None] + self.step
            back[:, t] = ways.argmax(axis=1)
            best = np.where((t < lengths)[:, None], ways.max(axis=1) + scores[:, t], best)
        out = np.zeros(scores.shape[:2], np.int64)
        label, rows = best.argmax(axis=1), np.arange(len(lengths))
        for t in range(scores.shape[1] - 1, -1, -1):
            out[:, t] = label
            label = np.where((t < lengths) & (t > 0), back[rows, t, label], label)
        return [labels[:n] for labels, n in zip(out, lengths)]


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def train_tagger(rows: list[tuple[str, list[tuple[str, int, int]]]], rounds: int = 120, rate: float = 0.3, shrink: float = 1e-3) -> Tagger:
    """Fit the field to labelled texts by gradient steps on the likelihood of their labels."""
    described, truth = [], []
    for text, spans in rows:
        for chain in chains(text):
            described.append(chain_features(text, chain))
            labels = []
            for a, b in chain:
                inside = next(((k, start) for k, start, end in spans if start < b and a < end), None)
                labels.append(OUTSIDE if inside is None else 1 + 2 * KINDS.index(inside[0]) + (a > inside[1]))
            truth.append(labels)
    names = {f: k for k, f in enumerate(sorted({f for chain in described for word in chain for f in word}))}
    tagger = Tagger(names, np.zeros((len(names) + 1, LABELS)), np.zeros((LABELS, LABELS)), np.zeros(LABELS))
    index, scores, lengths = tagger.scores(described)
    n, width = scores.shape[:2]
    mask = np.arange(width) < lengths[:, None]
    gold = np.zeros((n, width, LABELS))
    for i, labels in enumerate(truth):
        gold[i, range(len(labels)), labels] = 1
    sums = [np.full(w.shape, 1e-6) for w in (tagger.emit, tagger.step, tagger.first)]
    for _ in range(rounds):
        scores = tagger.emit[index].sum(axis=2)
        ahead, behind = np.zeros(scores.shape), np.zeros(scores.shape)
        ahead[:, 0] = scores[:, 0] + tagger.first
        for t in range(1, width):
            ahead[:, t] = log_sum(ahead[:, t - 1, :, None] + tagger.step, 1) + scores[:, t]
        for t in range(width - 2, -1, -1):
            on = log_sum(tagger.step + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
            behind[:, t] = np.where(mask[:, t + 1, None], on, 0.0)
        total = log_sum(ahead[:, 0] + behind[:, 0], 1)
        off = (gold - np.exp(ahead + behind - total[:, None, None])) * mask[:, :, None]
        emit, step = np.zeros(tagger.emit.shape), np.zeros(tagger.step.shape)
        for k in range(index.shape[2]):
            np.add.at(emit, index[:, :, k].ravel(), off.reshape(-1, LABELS))
        for t in range(1, width):
            pairs = np.exp(ahead[:, t - 1, :, None] + tagger.step + (scores[:, t] + behind[:, t])[:, None, :] - total[:, None, None])
            step += ((gold[:, t - 1, :, None] * gold[:, t, None, :] - pairs) * mask[:, t, None, None]).sum(axis=0)
        for weights, gradient, squares in zip((tagger.emit, tagger.step, tagger.first), (emit, step, off[:, 0].sum(axis=0)), sums):
            gradient = gradient - shrink * len(rows) * weights
            squares += gradient ** 2
            weights += rate * gradient / np.sqrt(squares)
    tagger.emit[-1] = 0
    return tagger


def plausible(kind: int, value: str) -> bool:
    """Whether a tagged value can be of its kind at all: lengths, ranges and check digits."""
    digits = "".join(DIGIT.findall(value))
    if KINDS[kind] == "email":
        name, _, host = value.partition("@")
        return bool(name) and "." in host.strip(".") and "@" not in host
    if KINDS[kind] == "ip":
        parts = value.split(".")
        return len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p) < 4 and int(p) <= 255 for p in parts)
    if KINDS[kind] == "card":
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    return 9 <= len(digits) <= 15


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[int, int, int]]]:
    """Per text, the spans that the tagger finds: start, place in ``KINDS``, and end."""
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    found = sorted(((k, chain) for k, text in enumerate(texts) for chain in chains(text)), key=lambda x: len(x[1]))
    start = 0
    while start < len(found):  # chains of like length together, at most some thousand words at once
        stop = start + 1
        while stop < len(found) and (stop - start) * len(found[stop][1]) < 4096 and len(found[stop][1]) <= 2 * len(found[start][1]):
            stop += 1
        group = found[start:stop]
        for (k, chain), labels in zip(group, tagger.decode([chain_features(texts[k], c) for k, c in group])):
            at = 0
            while at < len(chain):
                label, first = int(labels[at]), at
                at += 1
                if label == OUTSIDE:
                    continue
                kind = (label - 1) // 2
                while at < len(chain) and labels[at] == 2 + 2 * kind:
                    at += 1
                a, b = chain[first][0], chain[at - 1][1]
                value = texts[k][a:b]
                a, b = a + len(value) - len(value.lstrip("\"'<[{,;:")), b - len(value) + len(value.rstrip("\"'>]}.,;:!?"))
                if plausible(kind, texts[k][a:b]):
                    out[k].append((a, kind, b))
        start = stop
    return out


def find_personal_data(docs: DataFrame, tagger: Tagger, text: str = "text") -> Column:
    """An array of the spans of personal data in a text, by start and kind: ``kind``, ``start``, ``end`` (code points,
    end exclusive) and ``strict``, whether a pattern found it.  Spans of the tagger are added where they touch none of
    those.  NULL and empty texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_())])

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,strict:boolean>>")
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = []
            for start in range(0, len(batch), 256):
                texts = [t or "" for t in batch.slice(start, 256).to_pylist()]
                for text, tagged in zip(texts, tagged_spans(texts, shared.value)):
                    strict = pattern_spans(text)
                    more = [s for s in tagged if all(s[2] <= a or b <= s[0] for a, _, b in strict)] if tagged else []
                    out.append([{"kind": KINDS[k], "start": a, "end": b, "strict": known} for a, k, b, known in
                                sorted([*((*s, True) for s in strict), *((*s, False) for s in more)])])
            yield pa.array(out, pa.list_(kind))

    return spans(F.col(text))
