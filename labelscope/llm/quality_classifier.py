"""Text quality by how well a text compresses next to good and to bad text.

Zstandard dictionaries hold samples of text labelled good and bad.  A text is
compressed with each; the difference of the two sizes, as a part of their sum,
tells which kind it resembles.  This is done for the text itself and for its
shape, in which all small letters are alike, as are all capitals and all
digits: words tell the subject, the shape tells how a text is written.  A
logistic curve fitted on other labelled texts turns both differences into a
probability.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labelscope.llm.language import held_out
from labelscope.session import saved
from labelscope.sources.tables import read_table

SAMPLE_DOCS = 1_500  # labelled documents that are read per class, about
DICTIONARY_BYTES = 112 << 10
PIECE = 2_048  # characters that a document gives to a dictionary at most, so that it holds many documents
BLOCK_BYTES = 256  # a text is compressed in blocks, so that all of it is seen next to the dictionary alone
LEVEL = 3
THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityModel:
    good: tuple[bytes, ...]  # a dictionary per view of a text
    bad: tuple[bytes, ...]
    weights: tuple[float, ...]  # of the views' differences and the density, then the intercept
    base: float  # share of good among the labels


_SHAPE = bytes(48 if chr(b).isdigit() else 65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b >= 128 else b
               for b in range(256))
_LEADS = bytes(range(192, 256))


def views(text: str) -> tuple[bytes, bytes]:
    """The UTF-8 text, and its shape; letters outside ASCII count as small ones."""
    raw = text.encode("utf-8", "surrogatepass")
    return raw, raw.translate(_SHAPE, _LEADS)


@lru_cache(4)
def compressor(sample: bytes) -> zstandard.ZstdCompressor:
    made = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    made.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=made, write_content_size=False, write_checksum=False, write_dict_id=False)


def size_differences(texts: list[str | None], good: tuple[bytes, ...], bad: tuple[bytes, ...]) -> np.ndarray:
    """Per text: (size with bad - size with good) / (their sum) of each view, then the text's own density.

    The density is the logarithm of the compressed part of the text: text that
    repeats itself needs little room next to either dictionary.  Empty texts
    have 0 throughout.
    """
    pairs = [(compressor(a).compress, compressor(b).compress) for a, b in zip(good, bad)]
    out = np.zeros((len(texts), len(pairs) + 1))
    for i, text in enumerate(texts):
        if text:
            for k, (view, (as_good, as_bad)) in enumerate(zip(views(text), pairs)):
                blocks = [view[j:j + BLOCK_BYTES] for j in range(0, len(view), BLOCK_BYTES)]
                near, far = sum(map(len, map(as_good, blocks))), sum(map(len, map(as_bad, blocks)))
                out[i, k] = (far - near) / (far + near)
                if not k:
                    out[i, -1] = np.log((far + near) / (2 * len(view)))
    return out


def fit_curve(x: np.ndarray, y: np.ndarray, steps: int = 100) -> np.ndarray:
    """Weights and intercept of a logistic curve by Newton's method, with a weak pull towards 0."""
    design, weights = np.column_stack([x, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    pull = np.append(np.full(x.shape[1], 1e-3), 1e-6)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + np.diag(pull)
        move = np.linalg.solve(hessian, design.T @ (y - p) - pull * weights)
        weights += np.clip(move, -20, 20)
        if np.abs(move).max() < 1e-9:
            break
    return weights


def dictionaries(pieces: list[str]) -> tuple[bytes, ...]:
    """Per view, ``pieces`` of text, as much as a dictionary holds."""
    return tuple(b"\n".join(view)[-DICTIONARY_BYTES:] for view in zip(*map(views, pieces)))


def learn_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """A model from ``text`` of ``docs`` and ``quality`` of ``labels`` (1 good, 0 bad), joined by ``doc_id``.

    Rows with a null are left out, texts that repeat within a class count once, other columns are ignored.  The model is
    fitted on the labels with the smallest hashes of their id, about ``SAMPLE_DOCS`` a class: half of their texts fill the
    dictionaries, each with a piece from a hashed place, and half fit the curve, as a whole and in
    parallel tasks.  Each class weighs as much as it has documents.  Without both classes
    the score only follows their shares.
    """
    labels = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).dropna()
    sizes = {r.quality: r["count"] for r in labels.groupBy("quality").count().collect()}
    good, bad = sizes.get(1, 0), sizes.get(0, 0)
    if not good or not bad:
        return QualityModel((), (), (0.0, 0.0 if good == bad else 5.0 if good else -5.0), float(good > bad) if good + bad else 0.5)
    share = F.when(F.col("quality") == 1, min(1.0, SAMPLE_DOCS / good)).otherwise(min(1.0, SAMPLE_DOCS / bad))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * float(1 << 30)
    sample = F.broadcast(labels.where(drawn))  # a bounded number of ids
    texts = saved(docs.select("doc_id", "text").where("text <> ''").join(sample, "doc_id")
                  .select(F.xxhash64("text").alias("key"), "text", "quality"))
    place = F.pmod(F.xxhash64("key"), F.greatest(F.length("text") - PIECE + 1, F.lit(1))).cast("int") + 1
    pieces = sorted({tuple(row) for row in texts.where("key % 2 = 0")
                     .select("key", F.substring("text", place, F.lit(PIECE)), "quality").collect()})
    fill = {q: dictionaries([piece for _, piece, own in pieces if own == q]) for q in (0, 1)}
    if not fill[0] or not fill[1]:
        return QualityModel((), (), (0.0, float(np.log(good / bad))), good / (good + bad))

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def differences(texts: pd.Series) -> pd.Series:
        return pd.Series(list(size_differences(texts.tolist(), fill[1], fill[0])))

    rows = sorted({(r.key, r.quality, *r.x) for r in texts.where("key % 2 <> 0")
                   .select("key", "quality", differences("text").alias("x")).collect()})
    found = np.array([row[1:] for row in rows]).reshape(len(rows), len(fill[0]) + 2)
    weights = fit_curve(found[:, 1:], found[:, 0])
    fitted = [max(1, int((found[:, 0] == q).sum())) for q in (0, 1)]
    weights[-1] += np.log(good / bad) - np.log(fitted[1] / fitted[0])  # the sample has other shares
    return QualityModel(fill[1], fill[0], tuple(weights.tolist()), good / (good + bad))


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, the probability that the whole text is good.

    Null and empty texts get the share of good labels.  An existing column
    ``score`` is replaced.
    """
    @F.pandas_udf(T.DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        value = size_differences(texts.tolist(), model.good, model.bad) @ np.array(model.weights[:-1]) + model.weights[-1]
        curve = 1 / (1 + np.exp(-np.clip(value, -700, 700)))
        return pd.Series(np.where([bool(t) for t in texts], curve, model.base))

    return docs.withColumn("score", score.asNondeterministic()("text"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is never learned from."""
    docs = (read_table(spark, data_dir, "documents").select("doc_id", "text")
            .withColumn("held_out", held_out(F.col("doc_id"), 5, 0)))
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    model = learn_quality(docs, labels.where(~held_out(F.col("doc_id"), 5, 0)))
    return with_quality(docs, model).select("doc_id", "held_out", "score",
                                            (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
