"""Language of a text by cross-parsing it against labelled text.

Every language has a suffix automaton of a sample of its text.  A document is
cut greedily into the longest phrases that occur in the sample; the language
whose sample needs the fewest phrases for the text's length wins.

The automata are small tables over each language's own letters, so many texts are parsed at once with
NumPy, one character of each per step.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelscope.sources.tables import read_table

UNDETERMINED = "und"
SAMPLE_DOCS = 400  # labelled documents that are read per language, about
SAMPLE_CHARS = 16_000  # characters of them that make the language's automaton
SEGMENT = 512  # a text is parsed in segments of this length side by side; a phrase ends with its segment
BLOCK_CHARS = 1_000_000  # texts are parsed together up to about this length
FLAG = np.uint32(1 << 31)  # of a step that had to start a new phrase
DENSE_CELLS = 1 << 22  # an automaton of more states times letters is kept as a sorted list of its transitions


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts every substring of ``symbols``; state 0 is the start."""
    moves, link, length, last = [{}], [-1], [0], 0
    for symbol in symbols:
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        state = last
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = moves[state][symbol]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                while state >= 0 and moves[state].get(symbol) == target:
                    moves[state][symbol] = copy
                    state = link[state]
                link[target] = link[new] = copy
        last = new
    return moves


def plain_letters(text: str) -> str:
    """Letters in lower case, with one space for everything between them."""
    return " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split())


class Moves:
    """The transitions of one language's automaton.

    States are numbered in steps of the number of symbols, so that state plus symbol is a
    transition's key.  ``own`` turns the numbers of all letters into symbols: 0 for what is no letter, the last
    one for letters that the language's sample lacks.
    """

    def __init__(self, sample: str, number: dict[str, int]):
        letters = sorted(set(sample) | {" "})  # a space is the first
        symbol = {c: i for i, c in enumerate(letters)}
        self.symbols = len(letters) + 1
        self.own = np.full(len(number) + 1, self.symbols - 1, np.uint32)
        self.own[[number[c] for c in letters]] = np.arange(len(letters))
        moves = suffix_automaton([symbol[c] for c in sample])
        keys = np.array([state * self.symbols + c for state, step in enumerate(moves) for c in step], np.uint32)
        targets = np.array([target * self.symbols for step in moves for target in step.values()], np.uint32)
        start = np.zeros(self.symbols, np.uint32)  # where a new phrase goes on, by its first symbol
        start[keys[:len(moves[0])]] = targets[:len(moves[0])]
        self.start = start | FLAG
        self.table = None
        if len(moves) * self.symbols <= DENSE_CELLS:
            self.table = np.tile(self.start, len(moves))
            self.table[keys] = targets
        else:
            order = np.argsort(keys)
            self.keys, self.targets = keys[order], targets[order]

    def step(self, state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """The next states; flagged where the phrase ends before the symbol."""
        key = state + symbol
        if self.table is not None:
            return self.table[key]
        place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[place] == key, self.targets[place], self.start[symbol])


class Parser:
    """Counts the phrases of texts against a sample per language."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [lang for lang, _ in samples]
        letters = sorted({c for _, text in samples for c in text} - {" "})
        number = {c: i for i, c in enumerate([" ", *letters])}  # 0 for all that is no letter, the last for letters in no sample
        self.code = np.zeros(0x110000, np.uint32)
        for point in range(0x110000):
            c = chr(point)
            if c.isalpha():
                self.code[point] = number.get(c.lower(), len(number))
        self.moves = [Moves(text, number) for _, text in samples]

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases per text (rows) and language (columns), and the texts' parsed lengths."""
        coded = [self.code[np.frombuffer(t.encode("utf-32-le", "surrogatepass"), "<u4")] for t in texts]
        owner = np.repeat(np.arange(len(texts)), [len(c) for c in coded])
        codes = np.concatenate(coded) if coded else np.zeros(0, np.uint32)
        keep = codes > 0  # of a run without letters, only the first character counts
        keep[1:] |= (codes[:-1] > 0) & (owner[1:] == owner[:-1])
        codes, owner = codes[keep], owner[keep]
        lengths = np.bincount(owner, minlength=len(texts))
        parts = -(-lengths // SEGMENT)
        text = np.repeat(np.arange(len(texts)), parts)
        place = np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)
        start = (np.cumsum(lengths) - lengths)[text] + place * SEGMENT
        size = np.minimum(lengths[text] - place * SEGMENT, SEGMENT)
        order = np.argsort(-size, kind="stable")
        text, start, size = text[order], start[order], size[order]
        live = np.searchsorted(-size, -np.arange(SEGMENT), side="left")  # segments with a character at each step
        counts = np.zeros((len(texts), len(self.moves)))
        for column, moves in enumerate(self.moves):
            symbols = moves.own[codes]
            state, ends = np.zeros(len(text), np.uint32), np.ones(len(text), np.uint32)
            for step in range(SEGMENT):
                n = live[step]
                if not n:
                    break
                move = moves.step(state[:n], symbols[start[:n] + step])
                ends[:n] += move >> np.uint32(31)
                state[:n] = move & ~FLAG
            counts[:, column] = np.bincount(text, ends, minlength=len(texts))
        return counts, lengths

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """``lang_pred`` and ``score``: the weight of the language among all, by its phrases."""
        texts = [t or "" for t in texts]
        counts, lengths = self.phrases(texts)
        known = np.array([any(map(str.isalpha, t)) for t in texts], bool)
        if not self.languages:
            return pd.DataFrame({"lang_pred": UNDETERMINED, "score": np.zeros(len(texts))})
        least = counts.min(axis=1, keepdims=True)
        score = np.where(known, 1 / np.exp(least - counts).sum(axis=1), 0.0)
        best = np.array(self.languages, object)[counts.argmin(axis=1)]
        return pd.DataFrame({"lang_pred": np.where(known, best, UNDETERMINED), "score": score})


@lru_cache(1)
def parser(samples: tuple[tuple[str, str], ...]) -> Parser:
    return Parser(samples)


def learn_languages(labelled: DataFrame) -> tuple[tuple[str, str], ...]:
    """A sample of text per language, from columns ``text`` and ``lang`` without nulls.

    The documents are those with the smallest hashes of their text, about
    ``SAMPLE_DOCS`` different ones a language, however often each is repeated;
    each gives an equal part of the sample, from a place that a hash chooses in
    the whole text, so that a common opening doesn't fill the sample.  Pieces
    that the sample already holds are left out.
    """
    labelled = labelled.select("text", "lang").dropna()
    different = F.count_distinct(F.xxhash64("text")).alias("texts")
    sizes = {r.lang: r.texts for r in labelled.groupBy("lang").agg(different).collect()}
    if not sizes:
        return ()
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, SAMPLE_DOCS / n))])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share[F.col("lang")] * float(1 << 30)
    spare = F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0))
    part = F.substring("text", F.pmod(F.xxhash64("text", F.lit("place")), spare + 1).cast("int") + 1, F.lit(SAMPLE_CHARS))
    texts: dict[str, list[str]] = {lang: [] for lang in sizes}
    for row in labelled.where(drawn).select("lang", part.alias("text")).distinct().collect():
        texts[row.lang].append(plain_letters(row.text))
    samples = []
    for lang, found in sorted(texts.items()):
        found = sorted(set(filter(None, found)), key=lambda text: (len(text), text))
        sample = ""
        for i, text in enumerate(found):  # what short texts leave goes to longer ones
            size = (SAMPLE_CHARS - len(sample)) // (len(found) - i)
            place = zlib.crc32(text.encode("utf-8", "surrogatepass")) % (max(len(text) - size, 0) + 1)
            piece = text[place:place + size].strip()
            if piece not in sample:
                sample += piece + " "
        if sample:
            samples.append((lang, sample.strip()))
    return tuple(samples)


def with_language(docs: DataFrame, samples: tuple[tuple[str, str], ...]) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` of the whole text.

    Null texts and texts without a letter get ``und`` and 0.  Existing columns
    of these names are replaced.  The function is declared non-deterministic so
    that a filter on its result doesn't run it a second time.
    """
    @F.pandas_udf(T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))
    def predict(texts: pd.Series) -> pd.DataFrame:
        block = texts.str.len().fillna(0).cumsum() // BLOCK_CHARS
        found = [parser(samples).predict(own.tolist()) for _, own in texts.groupby(block.to_numpy())]
        return pd.concat(found or [parser(samples).predict([])], ignore_index=True)

    return (docs.withColumn("_p", predict.asNondeterministic()("text"))
            .withColumns({"lang_pred": F.col("_p.lang_pred"), "score": F.col("_p.score")}).drop("_p"))


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document is kept from learning, by the CRC-32 of its id as text; null ids are."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(True))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is never learned from."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out(F.col("doc_id"), 4, 2))
    samples = learn_languages(docs.where("not held_out"))
    return with_language(docs.select("doc_id", "text", "held_out"), samples).select(
        "doc_id", "held_out", "lang_pred", "score")
