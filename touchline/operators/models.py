"""Learned match models with Spark ML: result from the odds, and over 2.5 goals.

Both train a logistic regression on the decoded matches (features built
with column expressions, fitted by Spark ML's distributed optimiser), hold
out every match whose message offset is divisible by 5, save the fitted
pipeline so that later runs can score without training, and score every
example, labelled or not.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MATCH_ID = ["partition", "offset", "position"]
OUTCOME_FIELDS = ["H_BET", "X_BET", "A_BET", "WIN"]
OVER_FIELDS = ["HT_H_Score", "HT_A_Score", "H_Shots_on_Goal", "A_Shots_on_Goal", "OVER_2.5"]
OUTCOMES = ["1", "X", "2"]


def held_out(offset: Column) -> Column:
    """Evaluation rows: message offsets divisible by 5."""
    return F.pmod(offset, F.lit(5)) == 0


def _implied(odds: Column) -> Column:
    """1 / odds for positive odds, else 0."""
    return F.when(odds > 0, F.lit(1.0) / odds).otherwise(F.lit(0.0))


def outcome_examples(matches: DataFrame) -> DataFrame:
    """Matches with all three odds; label 0/1/2 for WIN '1'/'X'/'2', else null."""
    rows = matches.where(F.col("H_BET").isNotNull() & F.col("X_BET").isNotNull() & F.col("A_BET").isNotNull())
    ih, ix, ia = _implied(F.col("H_BET")), _implied(F.col("X_BET")), _implied(F.col("A_BET"))
    total = ih + ix + ia

    def share(c: Column) -> Column:
        return F.when(total > 0, c / total).otherwise(F.lit(1.0 / 3))

    label = F.when(F.col("WIN") == "1", 0.0).when(F.col("WIN") == "X", 1.0).when(F.col("WIN") == "2", 2.0)
    # the lowest-odds outcome as indicator features, ties going to home, then draw
    fav_home = (ih >= ix) & (ih >= ia)
    fav_draw = ~fav_home & (ix >= ia)
    return rows.select(
        *MATCH_ID,
        share(ih).alias("q_home"), share(ix).alias("q_draw"), share(ia).alias("q_away"),
        F.log(F.greatest(F.col("H_BET"), F.lit(1e-6)) / F.greatest(F.col("A_BET"), F.lit(1e-6))).alias("log_ratio"),
        fav_home.cast("double").alias("fav_home"),
        fav_draw.cast("double").alias("fav_draw"),
        (~fav_home & ~fav_draw).cast("double").alias("fav_away"),
        label.alias("label"),
    )


def _saved(model: PipelineModel, path: str | None) -> PipelineModel:
    """Save the fitted pipeline and return it loaded back, the form later scoring runs use.

    The loaded model carries no training summary, which would otherwise tie
    the model to the session that trained it.
    """
    if not path:
        return model
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def fit_outcome_model(examples: DataFrame, path: str | None = None) -> PipelineModel:
    """Multinomial logistic regression on implied probabilities, trained on non-held-out labelled rows."""
    train = examples.where(F.col("label").isNotNull() & ~held_out(F.col("offset")))
    pipeline = Pipeline(stages=[
        VectorAssembler(
            inputCols=["q_home", "q_draw", "q_away", "log_ratio", "fav_home", "fav_draw", "fav_away"],
            outputCol="features",
        ),
        LogisticRegression(family="multinomial", maxIter=100, regParam=1e-4),
    ])
    return _saved(pipeline.fit(train), path)


def score_outcomes(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """partition, offset, position, predicted ('1', 'X' or '2') and the three probabilities."""
    scored = model.transform(examples).select(*MATCH_ID, vector_to_array("probability").alias("_p"))
    p = [F.coalesce(F.get(F.col("_p"), i), F.lit(0.0)) for i in range(3)]
    total = p[0] + p[1] + p[2]
    probs = scored.select(*MATCH_ID, *[(p[i] / total).alias(n) for i, n in enumerate(["p_home", "p_draw", "p_away"])])
    best = F.when((F.col("p_home") >= F.col("p_draw")) & (F.col("p_home") >= F.col("p_away")), F.lit("1")).when(
        F.col("p_draw") >= F.col("p_away"), F.lit("X")
    ).otherwise(F.lit("2"))
    return probs.select(*MATCH_ID, best.alias("predicted"), "p_home", "p_draw", "p_away")


def over25_examples(matches: DataFrame) -> DataFrame:
    """Matches with half-time score and shots on goal; label 1/0 from OVER_2.5 where known."""
    rows = matches.where(
        F.col("HT_H_Score").isNotNull() & F.col("HT_A_Score").isNotNull()
        & F.col("H_Shots_on_Goal").isNotNull() & F.col("A_Shots_on_Goal").isNotNull()
    )
    return rows.select(
        *MATCH_ID,
        F.col("HT_H_Score").alias("ht_home"), F.col("HT_A_Score").alias("ht_away"),
        (F.col("HT_H_Score") + F.col("HT_A_Score")).alias("ht_goals"),
        F.col("H_Shots_on_Goal").alias("shots_home"), F.col("A_Shots_on_Goal").alias("shots_away"),
        (F.col("H_Shots_on_Goal") + F.col("A_Shots_on_Goal")).alias("shots"),
        F.col("`OVER_2.5`").cast("double").alias("label"),
    )


def fit_over25_model(examples: DataFrame, path: str | None = None) -> PipelineModel:
    """Binary logistic regression on half-time goals and shots, trained on non-held-out labelled rows."""
    train = examples.where(F.col("label").isNotNull() & ~held_out(F.col("offset")))
    pipeline = Pipeline(stages=[
        VectorAssembler(
            inputCols=["ht_home", "ht_away", "ht_goals", "shots_home", "shots_away", "shots"], outputCol="features"
        ),
        LogisticRegression(family="binomial", maxIter=100, regParam=1e-4),
    ])
    return _saved(pipeline.fit(train), path)


def score_over25(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """partition, offset, position and p_over, the chance of more than 2.5 goals."""
    scored = model.transform(examples).select(*MATCH_ID, vector_to_array("probability").alias("_p"))
    return scored.select(*MATCH_ID, F.coalesce(F.get(F.col("_p"), 1), F.lit(0.0)).alias("p_over"))
