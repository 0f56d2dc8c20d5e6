"""Toxicity scores: boosted trees over dense features, calibrated by isotonic regression.

Labelled documents are split in three by a hash of their id. The first part teaches a
lexicon: words and word beginnings that toxic documents use far more often than others. The
second trains the trees on features of whole texts: how dense lexicon words are and how
close to the second person, capitals, punctuation and obfuscated words. The third maps the
trees' output to probabilities. Fitting uses a bounded sample of the labelled documents;
scoring covers all documents in one pass without a shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored

#: Labelled documents used for fitting, at most.
SAMPLE = 20_000
#: Lexicon entries kept, the most telling first.
LEXICON = 5_000
#: An entry occurs in so many toxic documents of the first part at least.
MIN_TOXIC = 3

#: Common insults in the languages of the corpus, known before anything is learnt.
INSULTS = """
arse arsehole ass asshole bastard bitch clown coward creep crap cretin cunt damn dick disgusting dumb dumbass
dumbo fool freak fuck fucking garbage idiot idiotic imbecile jerk loser lunatic moron moronic nasty pathetic pig
prick psycho retard rubbish scum shit shithead sick slut stupid swine trash twat ugly useless vermin vile whore
wimp worthless
abruti connard connasse con crétin débile enculé imbécile merde minable ordure pute salaud salope stupide
abschaum arschloch depp dumm dummkopf dreck erbärmlich hurensohn idioten miststück schwachkopf schwein scheiße trottel
basura cabrón cretino escoria estúpido gilipollas idiota imbécil inútil mierda patético perdedor puta tonto
""".split()
#: Pronouns of the second person in the same languages.
SECOND_PERSON = set("""
you your yours yourself u ur tu te toi ton ta tes vous votre vos du dich dir dein deine euch euer ihr sie usted ustedes
tú ti tus vosotros vuestro
""".split())
#: Characters that stand for letters in obfuscated words.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
WORD = re.compile(r"[^\W_]+(?:[^\w\s]?[^\W_]+)*")
NEAR = 3


def entries(word: str) -> list[str]:
    """What a lexicon can know of a word: itself and its beginnings of 4 to 7 letters (with a hyphen)."""
    return [word, *(f"{word[:n]}-" for n in range(4, min(8, len(word))))]


def plain(word: str) -> str:
    """A word in lower case without disguise."""
    word = word.lower()
    return word if word.isalpha() or word.isdigit() else "".join(c for c in word.translate(DISGUISES) if c.isalpha())


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Log odds of the entries that mark toxic documents, from rows (text, toxic)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = (Counter(), Counter())
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = {plain(w) for w in WORD.findall(text or "")}
                found[int(toxic)].update({e for w in words for e in entries(w)})
            both = list(found[0].keys() | found[1].keys())
            yield pd.DataFrame({"entry": both, "clean": [found[0][e] for e in both], "toxic": [found[1][e] for e in both]})

    totals = labelled.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).first()
    counts = labelled.select("text", "toxic").mapInPandas(count, "entry string, clean long, toxic long")
    odds = F.log((F.col("toxic") + 0.5) / ((totals["toxic"] or 0) + 1)) - F.log((F.col("clean") + 0.5) / ((totals["clean"] or 0) + 1))
    telling = (
        counts.groupBy("entry")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(F.col("toxic") >= MIN_TOXIC)
        .select("entry", odds.alias("odds"), "toxic")
        .where("odds >= 1.5")
    )
    return {r["entry"]: r["odds"] for r in telling.orderBy(F.desc(F.col("odds") * F.log1p("toxic")), "entry").limit(LEXICON).collect()}


class Features:
    """Dense features of texts; remembers what the lexicon says of each word seen."""

    def __init__(self, lexicon: dict[str, float]) -> None:
        self.lexicon = lexicon
        self.insults = set(INSULTS)
        self.seen: dict[str, tuple[float, bool, bool, bool]] = {}

    def _look_up(self, word: str) -> tuple[float, bool, bool, bool]:
        """The weight of a word; whether it is an insult, second person, disguised."""
        if len(self.seen) > 500_000:
            self.seen.clear()
        bare = plain(word)
        weight = max(self.lexicon.get(e, 0.0) for e in entries(bare))
        mixed = not word.isalpha() and any(c.isalpha() for c in word) and bare != word.lower()
        told = self.seen[word] = (weight, bare in self.insults, bare in SECOND_PERSON, mixed)
        return told

    def of(self, text: str) -> list[float]:
        words = WORD.findall(text)
        if not words:
            return [0.0] * 14
        seen, look_up = self.seen, self._look_up
        told = [seen.get(w) or look_up(w) for w in words]
        weights, insult, second, mixed = np.array(told, np.float64).T
        n = len(words)
        strong = (weights >= 3) | (insult > 0)
        top = np.sort(weights)[::-1][:3]
        near = 0
        for at in np.flatnonzero(strong):
            near += second[max(0, at - NEAR) : at + NEAR + 1].any()
        capitals = sum(map(str.isupper, words))
        return [
            float(np.log1p(n)),
            float(insult.sum()),
            float(insult.sum() / n),
            float(strong.sum()),
            float(strong.sum() / n),
            float((weights >= 2).sum() / n),
            float(weights.sum() / n),
            float(top[0]),
            float(top.mean()),
            near / n,
            capitals / n,
            text.count("!") / n,
            text.count("?") / n,
            float(mixed.sum() / n),
        ]


def add_features(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """Add the column ``features``; a NULL text is empty. The lexicon has ``LEXICON`` entries at most."""
    known = docs.sparkSession.sparkContext.broadcast(lexicon)
    made: list[Features] = []

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        if not made:
            made.append(Features(known.value))
        return pd.Series([made[0].of(t or "") for t in texts], dtype=object)

    return docs.withColumn("features", array_to_vector(features("text")))


@dataclass
class Model:
    """A fitted scorer; without trees it gives every text the same score."""

    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    scale: IsotonicRegressionModel | None
    share: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, from 0 to 1; the text is all that it reads."""
        if self.trees is None:
            return docs.withColumn("score", F.lit(self.share))
        raw = self.trees.transform(add_features(docs, self.lexicon)).withColumn("raw", vector_to_array("probability")[1])
        scored = self.scale.transform(raw)
        return scored.select(*docs.columns, F.greatest(F.lit(0.0), F.least(F.lit(1.0), "calibrated")).alias("score"))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit on at most ``sample`` labelled documents (doc_id, toxic 0 or 1), chosen by a hash of their id.

    Rows without a label are ignored. If any part of the sample has only one class, the
    model scores every text with the share of toxic labels.
    """
    chosen = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    part = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(10))
    rows = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn("part", part), "labelled")
    parts = {"lexicon": F.col("part") < 4, "trees": F.col("part").between(4, 7), "scale": F.col("part") > 7}
    classes = rows.agg(F.avg("toxic").alias("share"), *(F.countDistinct(F.when(p, F.col("toxic"))).alias(n) for n, p in parts.items())).first()
    share = float(classes["share"] or 0.0)
    if min(classes[n] for n in parts) < 2:
        return Model({}, None, None, share)
    lexicon = learn_lexicon(rows.where(parts["lexicon"]))
    dense = stored(add_features(rows.where("part >= 4"), lexicon).select("toxic", "part", "features"), "features")
    trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=4, stepSize=0.2, seed=1).fit(dense.where(parts["trees"]))
    raw = trees.transform(dense.where(parts["scale"])).select(F.col("toxic").cast("double"), vector_to_array("probability")[1].alias("raw"))
    scale = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="calibrated").fit(raw)
    return Model(lexicon, trees, scale, share)
