"""Log-probability of documents under a subword lattice model.

Every way to cut a word into pieces of an existing vocabulary is a path through a lattice. A path
weighs the product of its pieces' probabilities, and a word's probability is the sum over all
paths, found by a forward recursion in log space. Characters outside the vocabulary are spelled in
bytes, so every word has a probability.

The vocabulary brings a rank for each piece. Ranks start the piece probabilities, and expectation
maximisation over the words of the corpus refines them. A word's lattice also has an arc for the
whole word, weighted by its discounted count in the corpus, so frequent words are predicted from
their counts and new ones from their pieces. Word counts cover the whole corpus and stay in tables.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from math import exp, log, log10

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.llm.text import lower_words
from stationcast.sources.workspace import Workspace

# The token after a text's last word. Words never hold a space, so it cannot clash.
END = " "
_START = "▁"
_FLUSH = 300_000
_NEVER = float("-inf")


def read_pieces(model_file: str) -> dict[str, float]:
    """Pieces of a SentencePiece vocabulary with starting log-probabilities, by Zipf's law on their ranks."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    usable = [k for k in range(len(model)) if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k))]
    ranked = sorted(usable, key=model.get_score, reverse=True)
    return {model.id_to_piece(k): -log(rank + 10.0) for rank, k in enumerate(ranked)}


class Lattice:
    """Piece log-probabilities: word-initial pieces carry the mark, the others and the word's end do not."""

    def __init__(self, weights: dict[str, float]):
        """`weights` are log-weights; each of the two groups is scaled to add up to 1."""
        # Bytes have names that no text holds, as words have no spaces.
        spelled = {f" {b:02x}": min(weights.values()) for b in range(256)}
        full = {"": -log(4.0), _START: min(weights.values())} | spelled | weights
        total = {first: sum(exp(w) for p, w in full.items() if p.startswith(_START) == first) for first in (True, False)}
        self.logs = {p: w - log(total[p.startswith(_START)]) for p, w in full.items()}
        # A word's first piece is looked up whole. The others are found from their last character
        # backwards: minus infinity marks what only ends a piece, so that a longer one may follow.
        self.first = {p: w for p, w in self.logs.items() if p.startswith(_START)}
        self.longest = max(map(len, self.first))
        inner = {p: w for p, w in self.logs.items() if p and not p.startswith(_START)}
        self.inner = dict.fromkeys((p[k:] for p in inner for k in range(1, len(p))), _NEVER) | inner

    @staticmethod
    def spelling(char: str) -> list[str]:
        """The byte pieces of a character outside the vocabulary."""
        return [f" {b:02x}" for b in char.encode("utf-8", "surrogatepass")]

    def score(self, word: str) -> float:
        """Natural log-probability of a word, all segmentations together."""
        return next(self.scan([word]))

    def scan(self, words: Iterable[str], counts: dict[str, float] | None = None) -> Iterator[float]:
        """Natural log-probability of each word, all segmentations together.

        A word goes on from the beginning it shares with the word before, so sorted words take the
        least work. After the last word, `counts` has gained how often each piece is used on average.
        Characters outside the vocabulary are counted with a space before them; `spelling` gives their pieces.
        """
        first, inner, longest = self.first.get, self.inner.get, self.longest
        # For each place in the word: the log-probability of reaching it, that by each last piece,
        # and how many words so far have a piece that ends there, on average.
        last, reached, by_piece, passed = "", [0.0], [()], [0.0]

        def count_back(place: int) -> None:
            """Count the pieces that end after `place`, which no later word shares."""
            while len(passed) > place + 1:
                times, here, ways = passed.pop(), reached.pop(), by_piece.pop()
                for way, start, piece in ways:
                    n = times * exp(way - here) if len(ways) > 1 else times
                    passed[start] += n
                    counts[piece] += n

        for word in words:
            text, same = _START + word, 0
            for a, b in zip(text, last):
                if a != b:
                    break
                same += 1
            if counts is not None:
                count_back(same)
            del reached[same + 1 :]
            for end in range(same + 1, len(text) + 1):
                ways = []
                for start in range(end - 1, 0, -1):
                    piece = text[start:end]
                    weight = inner(piece)
                    if weight is None:
                        break
                    if weight != _NEVER:
                        ways.append((reached[start] + weight, start, piece))
                if end > 1 and not (ways and ways[0][1] == end - 1):
                    char = text[end - 1]
                    ways.append((reached[end - 1] + sum(self.logs[p] for p in self.spelling(char)), end - 1, f" {char}"))
                if end <= longest and (weight := first(text[:end])) is not None:
                    ways.append((weight, 0, text[:end]))
                here = ways[0][0]
                if len(ways) > 1:
                    high = max(ways)[0]
                    here = high + log(sum([exp(way - high) for way, _, _ in ways]))
                reached.append(here)
                if counts is not None:
                    by_piece.append(ways)
                    passed.append(0.0)
            if counts is not None:
                passed[-1] += 1.0
                counts[""] += 1.0
            last = text
            yield reached[-1] + self.logs[""]
        if counts is not None:
            count_back(0)


def count_words(docs: DataFrame) -> DataFrame:
    """(`word`, `n`): how often the texts with `_learn` use each word; 0 for words of other texts only."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])
            counts.clear()
            return out

        for batch in batches:
            for text, learn in zip(batch.column("text"), batch.column("_learn")):
                found = lower_words(text.as_py())
                counts[END] += 0
                if learn.as_py():
                    counts.update(found)
                    counts[END] += 1
                else:
                    counts.update(dict.fromkeys(found, 0))
                if len(counts) > _FLUSH:
                    yield flush()
        yield flush()

    return docs.select("text", "_learn").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def fit_lattice(known: DataFrame, pieces: dict[str, float], rounds: int = 2) -> Lattice:
    """Fit piece probabilities to the different words of the corpus, each counted once."""
    lattice = Lattice(pieces)
    for _ in range(rounds):
        shared = known.sparkSession.sparkContext.broadcast(lattice)

        def expect(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            lattice, counts = shared.value, defaultdict(float)
            for _ in lattice.scan((word for batch in batches for word in batch.column("word").to_pylist()), counts):
                pass
            for spelled in [p for p in counts if p not in lattice.logs]:
                n = counts.pop(spelled)
                for piece in lattice.spelling(spelled[1:]):
                    counts[piece] += n
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.float64())], names=["piece", "n"])

        # One row for each piece of the vocabulary at most.
        used = known.select("word").mapInArrow(expect, "piece string, n double").groupBy("piece").agg(F.sum("n").alias("n")).collect()
        counts = {r["piece"]: r["n"] for r in used}
        lattice = Lattice({p: log(counts.get(p, 0.0) + 0.01) for p in lattice.logs})
    return lattice


def _word_scores(words: DataFrame, lattice: Lattice, space: Workspace) -> tuple[DataFrame, int]:
    """`words` with `base` and `model`, the log10 probability of each, and the number of tokens learned from."""
    total = words.agg(
        F.sum("n").alias("tokens"), *[F.count_if(c).alias(name) for name, c in (("kinds", F.col("n") > 0), ("once", F.col("n") == 1), ("twice", F.col("n") == 2))]
    ).first()
    tokens, kinds = total["tokens"] or 0, total["kinds"]
    discount = min(0.95, max(0.05, total["once"] / (total["once"] + 2 * total["twice"]))) if total["once"] else 0.5
    new = discount * kinds / tokens if tokens else 1.0
    shared = words.sparkSession.sparkContext.broadcast(lattice)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for spelled, n in zip(shared.value.scan(batch.column("word").to_pylist()), batch.column("n").to_pylist()):
                pieces = log(new) + spelled
                whole = log((n - discount) / tokens) if n else float("-inf")
                high, low = max(pieces, whole), min(pieces, whole)
                out.append((high + log(1.0 + exp(low - high))) / log(10))
            base = [log10((n + 0.5) / (tokens + 0.5 * (kinds + 1))) for n in batch.column("n").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), pa.array(base), pa.array(out, pa.float64())], names=["word", "n", "base", "model"])

    return space.write(words.mapInArrow(score, "word string, n long, base double, model double"), "word-scores"), tokens


def score_documents(docs: DataFrame, held_out: Column, model_file: str, space: Workspace, common: int = 100_000) -> DataFrame:
    """`doc_id`, `held_out`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score` of each document.

    `score` is the log10 probability of a text's words and its end under the lattice model,
    `base_score` that under smoothed word counts, both learned from the documents that are not
    `held_out`. `n_known` counts tokens that those documents have. `model_file` is a SentencePiece
    vocabulary, read by the driver alone. The `common` most frequent words are looked up in memory;
    all others are joined with the table of word scores. Missing texts count as empty, which
    leaves only the end; repeated rows and null ids are scored like others.
    """
    rows = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    # Sorted, as neighbours in the alphabet share most of the work on their pieces.
    words = space.write(count_words(rows.withColumn("_learn", ~F.col("held_out"))).sortWithinPartitions("word"), "words")
    known = words.where((F.col("n") > 0) & (F.col("word") != END))
    scored, tokens = _word_scores(words, fit_lattice(known, read_pieces(model_file)), space)
    top = scored.orderBy(F.col("n").desc(), "word").limit(common).collect()
    shared = docs.sparkSession.sparkContext.broadcast({r["word"]: (r["n"] > 0, r["base"], r["model"]) for r in top})
    names = ["key", "doc_id", "held_out", "word", "n", "n_known", "base", "model"]
    types = [pa.int64(), pa.int64(), pa.bool_(), pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each document with the sums over its common words, then one for each rare word in it."""
        table, key = shared.value, TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                out, keys, rare, times = [], [], [], []
                part = batch.slice(at, 500)
                for doc_id, text, held in zip(*[part.column(c) for c in ("doc_id", "text", "held_out")]):
                    key, found, n_known, base, model = key + 1, lower_words(text.as_py()), 0, 0.0, 0.0
                    for word, n in Counter([*found, END]).items():
                        entry = table.get(word)
                        if entry is None:
                            keys.append(key)
                            rare.append(word)
                            times.append(n)
                        else:
                            n_known, base, model = n_known + n * entry[0], base + n * entry[1], model + n * entry[2]
                    out.append((key, doc_id.as_py(), held.as_py(), None, len(found) + 1, n_known, base, model))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)
                given = {"key": keys, "word": rare, "n": times}
                columns = [pa.array(given[c], t) if c in given else pa.nulls(len(keys), t) for c, t in zip(names, types)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = "key long, doc_id long, held_out boolean, word string, n long, n_known long, base double, model double"
    parts = space.write(rows.mapInArrow(look_up, schema), "lookups")
    rare = (
        parts.where("word IS NOT NULL")
        .select("key", "word", F.col("n").alias("times"))
        .join(scored, "word")
        .groupBy("key")
        .agg(
            F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("_known"),
            F.sum(F.col("times") * F.col("base")).alias("_base"),
            F.sum(F.col("times") * F.col("model")).alias("_model"),
        )
    )
    return parts.where("word IS NULL").join(rare, "key", "left").select(
        "doc_id",
        "held_out",
        F.col("n").alias("n_tokens"),
        (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("_base", F.lit(0.0))).alias("base_score"),
        (F.col("model") + F.coalesce("_model", F.lit(0.0))).alias("score"),
    )


def vocabulary_file(folder: str | None = None) -> str:
    """The SentencePiece vocabulary in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
