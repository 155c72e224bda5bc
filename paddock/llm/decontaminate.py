"""Benchmark decontamination with a generalised suffix automaton of the benchmark's words.

The automaton holds every run of words of every item in space that grows with the items' words.  Each
document streams through it once; where the longest match is long enough, its last words are a passage of
the benchmark.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.tables import stored

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Benchmark words in one automaton, about; larger benchmarks are matched in several passes.
AUTOMATON_WORDS = 200_000
PASSAGES = "struct<n_words:bigint,spans:array<struct<first:int,last:int,start:int,end:int>>,items:array<string>,rest:string>"
ARROW_PASSAGES = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([(name, pa.int32()) for name in ("first", "last", "start", "end")]))),
    ("items", pa.list_(pa.string())),
    ("rest", pa.string())])


class SuffixAutomaton:
    """All windows of ``window`` words of the added items; an item of fewer words is one window."""

    def __init__(self, window: int):
        self.window, self.vocabulary = window, {}
        self.next, self.link, self.length = [{}], [-1], [0]
        self.items: list[frozenset | set] = [set()]
        self.short: dict[int, list[tuple[int, str]]] = {}
        self.whole: list[tuple[str, list[int]]] = []

    def state(self, length: int, edges: dict, link: int) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.length.append(length)
        self.items.append(set())
        return len(self.next) - 1

    def add(self, item: str, words: list[str]) -> None:
        tokens = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]
        if len(tokens) < self.window:
            self.whole.append((item, tokens))
        last = 0
        for token in tokens:
            last = self.extend(last, token)
            self.items[last].add(item)

    def split(self, parent: int, token: int, child: int) -> int:
        """A state for the shorter of the child's words only."""
        copy = self.state(self.length[parent] + 1, dict(self.next[child]), self.link[child])
        self.link[child] = copy
        while parent >= 0 and self.next[parent].get(token) == child:
            self.next[parent][token] = copy
            parent = self.link[parent]
        return copy

    def extend(self, last: int, token: int) -> int:
        child = self.next[last].get(token)
        if child is not None:
            return child if self.length[child] == self.length[last] + 1 else self.split(last, token, child)
        new = self.state(self.length[last] + 1, {}, 0)
        while last >= 0 and token not in self.next[last]:
            self.next[last][token] = new
            last = self.link[last]
        if last >= 0:
            child = self.next[last][token]
            self.link[new] = child if self.length[child] == self.length[last] + 1 else self.split(last, token, child)
        return new

    def finish(self) -> SuffixAutomaton:
        """Tell each state the items that hold its words, and the short items that end there."""
        for s in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            if self.length[self.link[s]] >= self.window:
                self.items[self.link[s]] |= self.items[s]
        for item, tokens in self.whole:
            s = 0
            for token in tokens:
                s = self.next[s][token]
            self.short.setdefault(s, []).append((len(tokens), item))
        # Short items that are endings of others are found along the links; each state knows the next such one.
        self.ends = [0] * len(self.next)
        for s in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.ends[s] = s if s in self.short else self.ends[self.link[s]]
        return self

    def matches(self, words: list[str]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of words (end exclusive, in order, not touching) inside windows, and the items of those."""
        spans, found = [], set()
        step, link, length, window, ends = self.next, self.link, self.length, self.window, self.ends
        s = matched = 0
        for at, token in enumerate(map(self.vocabulary.get, words)):
            if token is None:
                s = matched = 0
                continue
            after = step[s].get(token)
            while after is None and s:
                s = link[s]
                matched = length[s]
                after = step[s].get(token)
            if after is None:
                continue
            s, matched = after, matched + 1
            size = 0
            if matched >= window:
                while length[link[s]] >= window:
                    s = link[s]
                matched = min(matched, length[s])
                found |= self.items[s]
                size = window
            e = ends[s]
            while e:
                for n, item in self.short[e]:
                    if n <= matched:
                        found.add(item)
                        size = max(size, n)
                e = ends[link[e]]
            if size:
                first = at + 1 - size
                while spans and spans[-1][1] >= first:
                    first = min(first, spans.pop()[0])
                spans.append((first, at + 1))
        return spans, found


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, automaton_words: int = AUTOMATON_WORDS) -> DataFrame:
    """``docs`` with a column ``passages``: ``n_words`` of the text, the ``spans`` of benchmark passages in it (first
    and last word, end exclusive, and their code points ``start`` and ``end``), ``items``, the ids of the items
    that they come from, as sorted strings, and ``rest``, the text without its passages, or NULL if it has none.

    Words are letters, digits and non-ASCII characters, with A-Z in lower case.  A passage is ``window`` consecutive
    words of an item's text; an item of fewer words is one passage.  NULL and empty texts have no words; items with a
    NULL id or text are left out; repeated documents are each treated alike, and repeated items count once.
    """
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("string").alias("item"), "text")
    out = docs.withColumn("passages", F.lit(None).cast(PASSAGES))
    automaton, held = SuffixAutomaton(window), 0
    for row in items.toLocalIterator():
        words = WORDS.findall(lower_case(row["text"] or ""))
        automaton.add(row["item"], words)
        held += len(words)
        if held >= automaton_words:  # this one is full: the documents pass it before the next is built
            out = stored(out.withColumn("passages", passages_of(out, automaton)), "passages")
            automaton, held = SuffixAutomaton(window), 0
    return out.withColumn("passages", passages_of(out, automaton))


def lower_case(text: str) -> str:
    return pc.ascii_lower(pa.scalar(text)).as_py()


def united(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in order, with those that touch joined."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            first, last = out[-1][0], max(last, out.pop()[1])
        out.append((first, last))
    return out


def without(text: str, spans: list[dict]) -> str:
    starts, ends = [s["start"] for s in spans], [s["end"] for s in spans]
    return "".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))


def passages_of(docs: DataFrame, automaton: SuffixAutomaton) -> Column:
    """What the automaton finds in the texts, together with the passages found so far."""
    shared = docs.sparkSession.sparkContext.broadcast(automaton.finish())

    @F.arrow_udf(PASSAGES)
    def find(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        automaton = shared.value
        for texts, before in batches:
            out = []
            for text, lower, old in zip(texts, pc.ascii_lower(texts), before):
                lower, old = lower.as_py() or "", old.as_py() or {"spans": [], "items": [], "rest": None}
                words = WORDS.findall(lower)
                spans, items = automaton.matches(words)
                if spans:
                    places = [m.span() for m in WORDS.finditer(lower)]
                    known = [(s["first"], s["last"]) for s in old["spans"]]
                    cut = [{"first": a, "last": b, "start": places[a][0], "end": places[b - 1][1]} for a, b in united(spans + known)]
                    old = {"spans": cut, "items": sorted(items.union(old["items"])), "rest": without(text.as_py(), cut)}
                out.append({**old, "n_words": len(words)})
            yield pa.array(out, ARROW_PASSAGES)

    # Spark repeats a deterministic function for each filter on its result.
    find = find.asNondeterministic()
    return find("text", "passages")


def words_hit(passages: str = "passages") -> Column:
    return F.aggregate(f"{passages}.spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, most_coverage: float = 0.5) -> DataFrame:
    """``docs`` with the benchmark passages cut out of ``text``, and without the documents of whose words passages
    make up more than ``most_coverage``.  Other columns stay as they are; other documents aren't changed."""
    found = find_passages(docs.select(F.struct(*docs.columns).alias("row"), "text"), benchmark, window)
    clean = found.where(words_hit() <= most_coverage * F.col("passages.n_words"))
    return clean.select(F.col("row").withField("text", F.coalesce("passages.rest", "text")).alias("row")).select("row.*")
