"""Learned estimates: prompt category classifier, quality regressor and token price fit.

All fitting is distributed: the classifier is a Spark ML pipeline, the
regressor and the price fit are grouped aggregates whose small results are
joined back to score rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, functions as F

from tokenledger.functions import text as tx
from tokenledger.functions.values import clean_double, safe_div
from tokenledger.operators.lookup import join_checked, with_catalog_label

HOLDOUT_MODULUS = 5


def normalized_label(c: str = "query_category") -> F.Column:
    """A curator label trimmed and lower-cased, or NULL when it is not one of the eight categories."""
    lowered = F.lower(tx.strip_space(c))
    return F.when(lowered.isin(tx.LABELLED_CATEGORIES), lowered)


def labelled_prompts(catalog: DataFrame) -> DataFrame:
    """Catalog rows with text and a recognisable label, flagged as holdout when prompt_id % 5 == 0."""
    return (catalog.select("prompt_id", "query_text", normalized_label().alias("label"))
            .filter(F.col("query_text").isNotNull() & F.col("label").isNotNull())
            .withColumn("holdout", F.pmod(F.col("prompt_id"), F.lit(HOLDOUT_MODULUS)) == 0))


# Hashed feature sizes for word unigrams and bigrams. The model holds 8
# classes x their sum of weights, and each training task holds one such
# array, so they are kept small. (Character trigrams added nothing to holdout
# accuracy and tripled the cost on long pasted prompts.)
FEATURE_SIZES = {"_words": 1 << 15, "_bigrams": 1 << 15}


def category_pipeline(smoothing: float = 1.0) -> Pipeline:
    """Word unigram and bigram counts, hashed, with multinomial Naive Bayes.

    Naive Bayes trains in one aggregation pass over the labelled rows, where
    an iterative classifier would run one distributed job per iteration.
    """
    lower = SQLTransformer(statement="SELECT *, lower(coalesce(query_text, '')) AS _text FROM __THIS__")
    words = RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"[^\p{L}\p{N}_]+", minTokenLength=1)
    bigrams = NGram(n=2, inputCol="_words", outputCol="_bigrams")
    tf = [HashingTF(inputCol=c, outputCol=f"{c}_tf", numFeatures=n) for c, n in FEATURE_SIZES.items()]
    assemble = VectorAssembler(inputCols=[f"{c}_tf" for c in FEATURE_SIZES], outputCol="features")
    index = StringIndexer(inputCol="label", outputCol="label_index", stringOrderType="alphabetAsc")
    bayes = NaiveBayes(featuresCol="features", labelCol="label_index", smoothing=smoothing, modelType="multinomial")
    return Pipeline(stages=[lower, words, bigrams, *tf, assemble, index, bayes])


def fit_category_classifier(catalog: DataFrame) -> PipelineModel:
    """Train on non-holdout labelled catalog rows only.

    Each estimator in the pipeline makes its own pass over the training rows,
    so they are persisted (memory and disk) for the fit and released after it.
    """
    train = labelled_prompts(catalog).filter(~F.col("holdout")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return category_pipeline().fit(train)
    finally:
        train.unpersist()


def predict_category(model: PipelineModel, df: DataFrame, text: str = "query_text") -> DataFrame:
    """Add ``predicted_category`` (one of the eight names) to every row of ``df``."""
    labels = model.stages[-2].labels
    scored = model.transform(df.withColumnRenamed(text, "query_text") if text != "query_text" else df)
    names = F.array(*[F.lit(n) for n in labels])
    out = scored.withColumn("predicted_category", F.element_at(names, (F.col("prediction") + 1).cast("int")))
    keep = df.columns if text == "query_text" else [c if c != text else "query_text" for c in df.columns]
    return out.select(*keep, "predicted_category")


def classifier_accuracy(model: PipelineModel, catalog: DataFrame) -> DataFrame:
    """Holdout accuracy of the learned classifier and of the keyword rules, one row."""
    holdout = labelled_prompts(catalog).filter(F.col("holdout"))
    scored = predict_category(model, holdout)
    return scored.agg(
        F.count(F.lit(1)).alias("holdout_rows"),
        F.avg((F.col("predicted_category") == F.col("label")).cast("double")).alias("model_accuracy"),
        F.avg((tx.classify_category("query_text") == F.col("label")).cast("double")).alias("rules_accuracy"))


# Quality regressor: empirical-Bayes shrunk means. A model's mean pools its
# spellings; a (model, category) cell adds its mean residual shrunk toward 0
# by CELL_PRIOR pseudo-rows, so thin cells fall back to the model mean.
MODEL_PRIOR = 5.0
CELL_PRIOR = 400.0


def quality_rows(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Scored successes with normalised model and category and the holdout flag (request id % 5 == 0)."""
    q = F.col("data_quality_score")
    rows = raw.filter((F.col("data_status") == "success") & q.isNotNull() & ~F.isnan(q)).select(
        "data_request_id", "ingested_at", "data_quality_score", "data_model", "data_prompt_id")
    with_cat = with_catalog_label(rows, catalog, label="_label", spread_by=["data_request_id", "ingested_at"])
    return with_cat.select(
        "data_request_id", "ingested_at", q.alias("quality"),
        F.lower(tx.strip_space("data_model")).alias("_model"),
        F.coalesce(normalized_label("_label"), F.lit("unknown")).alias("_category"),
        (F.pmod(F.col("data_request_id"), F.lit(HOLDOUT_MODULUS)) == 0).alias("holdout"))


def fit_quality_model(train: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(overall mean, per-model means, per-cell offsets) learned from training rows."""
    # One row per model and category; the log is read once and all three tables come from these sums.
    sums = train.groupBy("_model", "_category").agg(F.sum("quality").alias("_s"), F.count(F.lit(1)).alias("_n")).checkpoint()
    overall = sums.agg(safe_div(F.sum("_s"), F.sum("_n")).alias("_mu"))
    per_model = (sums.groupBy("_model").agg(F.sum("_s").alias("_s"), F.sum("_n").alias("_n"))
                 .crossJoin(overall)
                 .select("_model", ((F.col("_s") + F.lit(MODEL_PRIOR) * F.col("_mu"))
                                    / (F.col("_n") + F.lit(MODEL_PRIOR))).alias("_model_mean")))
    excess = F.col("_s") - F.col("_n") * F.col("_model_mean")
    cells = sums.join(per_model, "_model").select(
        "_model", "_category", (excess / (F.col("_n") + F.lit(CELL_PRIOR))).alias("_offset"))
    return overall, per_model, cells


def predict_quality(rows: DataFrame, fitted: tuple[DataFrame, DataFrame, DataFrame]) -> DataFrame:
    overall, per_model, cells = fitted
    scored = join_checked(rows.crossJoin(overall), per_model, ["_model"], "left")
    scored = join_checked(scored, cells, ["_model", "_category"], "left")
    pred = F.coalesce(F.col("_model_mean"), F.col("_mu")) + F.coalesce(F.col("_offset"), F.lit(0.0))
    return scored.withColumn("predicted_quality", F.least(F.lit(5.0), F.greatest(F.lit(1.0), pred)))


def quality_predictions(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Predicted rating for every holdout row, from a model fitted on the other rows."""
    rows = quality_rows(raw, catalog)
    fitted = fit_quality_model(rows.filter(~F.col("holdout")))
    return predict_quality(rows.filter(F.col("holdout")), fitted).select(
        "data_request_id", "ingested_at", "predicted_quality")


def token_price_fit(raw: DataFrame, singular_tolerance: float = 1e-9) -> DataFrame:
    """Per model, least-squares prices per million input and output tokens, no intercept.

    The 2x2 normal equations come from one grouped aggregate; the fitted
    prices are joined back for an exact residual pass. When the token columns
    are proportional or all zero the system is singular and the fit is NULL.
    """
    c = clean_double("data_cost")
    rows = raw.filter(F.col("data_model").isNotNull() & c.isNotNull() & (F.col("data_cost") >= 0)
                      & F.col("data_input_tokens").isNotNull() & F.col("data_output_tokens").isNotNull()).select(
        F.col("data_model").alias("model"), F.col("data_cost").alias("y"),
        F.col("data_input_tokens").cast("double").alias("x1"), F.col("data_output_tokens").cast("double").alias("x2"))
    sums = rows.groupBy("model").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(F.col("x1") * F.col("x1")).alias("s11"),
        F.sum(F.col("x1") * F.col("x2")).alias("s12"), F.sum(F.col("x2") * F.col("x2")).alias("s22"),
        F.sum(F.col("x1") * F.col("y")).alias("s1y"), F.sum(F.col("x2") * F.col("y")).alias("s2y"))
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    solvable = det > F.lit(singular_tolerance) * F.col("s11") * F.col("s22")
    coef = sums.select(
        "model", "row_count",
        F.when(solvable, (F.col("s22") * F.col("s1y") - F.col("s12") * F.col("s2y")) / det).alias("a"),
        F.when(solvable, (F.col("s11") * F.col("s2y") - F.col("s12") * F.col("s1y")) / det).alias("b"))
    coef = coef.checkpoint()
    resid = (join_checked(rows, coef, ["model"])
             .groupBy("model").agg(F.avg(F.pow(F.col("y") - F.col("a") * F.col("x1") - F.col("b") * F.col("x2"), 2))
                                   .alias("_mse")))
    return coef.join(resid, "model", "left").select(
        "model", "row_count", (F.col("a") * F.lit(1e6)).alias("input_usd_per_mtok"),
        (F.col("b") * F.lit(1e6)).alias("output_usd_per_mtok"),
        F.when(F.col("a").isNotNull(), F.sqrt("_mse")).alias("rmse"))


