"""Fake-news classifier: word-count features, subject indicator, date parts, logistic regression.

Articles of both corpora are labelled, their dates parsed and imputed with the median, and each
is assigned to train, validation or test by a keyed hash. The features are raw counts of title
and body terms against vocabularies learned from training rows only, a one-hot subject and the
unscaled year, month and weekday, assembled by an MLlib pipeline. The model is an L2-penalised
logistic regression whose penalty matches strength C on the summed loss (regParam = 1/(C*n)).

The fitted pipeline is exported with ``PipelineModel.save`` and can be reloaded to label new
prepared articles. Metrics and confusion counts are aggregates over the predictions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import clean_body, term_list, with_clean_title
from tessera.plans.news import (
    NewsLookups,
    assign_split,
    date_features,
    impute_dates,
    labelled_articles,
    news_text,
    with_parsed_dates,
)
from tessera.session import new_run_dir

DATE_PARTS = ["year", "month", "day_of_week"]
FIELDS = ("title", "body")


def prepare_articles(articles: DataFrame, words: NewsLookups, seed: int = 42) -> DataFrame:
    """Label-independent preparation: split, cleaned term lists per field, imputed date parts."""
    dated = with_clean_title(impute_dates(with_parsed_dates(articles)), "title", "clean_title", words)
    return (
        date_features(assign_split(dated, seed))
        .withColumns(
            {
                "title_terms": term_list(F.col("clean_title"), words.stopwords),
                "body_terms": term_list(clean_body(F.col("text"), words.stopwords), words.stopwords),
            }
        )
        .select("article_id", "truthful", "split", "subject", "title_terms", "body_terms", *DATE_PARTS)
    )


def term_counts(prepared: DataFrame) -> DataFrame:
    """Long form: one row per article, field and term of the training vocabulary of that field."""
    long = prepared.select(
        "article_id",
        "split",
        F.explode(
            F.array(
                F.struct(F.lit("title").alias("field"), F.col("title_terms").alias("terms")),
                F.struct(F.lit("body").alias("field"), F.col("body_terms").alias("terms")),
            )
        ).alias("f"),
    ).select("article_id", "split", "f.field", F.explode("f.terms").alias("term"))
    vocab = long.where(F.col("split") == "train").select("field", "term").distinct()
    counts = long.groupBy("article_id", "field", "term").agg(F.count(F.lit(1)).alias("count"))
    return counts.join(vocab, ["field", "term"], "left_semi").select("article_id", "field", "term", "count")


def subject_indexer() -> StringIndexer:
    """Subjects seen in training, in code-point order; null or unseen subjects get no indicator."""
    return StringIndexer(inputCol="subject", outputCol="subject_idx", handleInvalid="keep", stringOrderType="alphabetAsc")


def one_hot_subject(prepared: DataFrame) -> DataFrame:
    """Each article's subject index among the training subjects, and the number of them."""
    model = subject_indexer().fit(prepared.where(F.col("split") == "train"))
    n = len(model.labels)
    return model.transform(prepared).select(
        "article_id",
        F.when(F.col("subject_idx") < n, F.col("subject_idx")).cast("int").alias("subject_index"),
        F.lit(n).cast("int").alias("num_categories"),
    )


def vocabulary_sizes(prepared: DataFrame) -> dict[str, int]:
    """Distinct training terms per field: the vocabulary sizes, with no cap (one pass for both)."""
    train = prepared.where(F.col("split") == "train")
    fields = train.select(
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"{f}_terms").alias("terms")) for f in FIELDS])
        ).alias("x")
    ).select("x.field", F.explode("x.terms").alias("t"))
    counts = {r.field: r.n for r in fields.distinct().groupBy("field").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {f: counts.get(f, 0) for f in FIELDS}


def feature_pipeline(sizes: dict[str, int], c: float, n_train: int) -> Pipeline:
    """Counts per field with no vocabulary cap, one-hot subject, date parts, then the classifier."""
    stages = [
        CountVectorizer(inputCol=f"{f}_terms", outputCol=f"{f}_vec", vocabSize=max(sizes[f], 1), minDF=1.0)
        for f in FIELDS
    ]
    stages += [
        subject_indexer(),
        OneHotEncoder(inputCols=["subject_idx"], outputCols=["subject_vec"], dropLast=True),
        VectorAssembler(inputCols=["title_vec", "body_vec", "subject_vec", *DATE_PARTS], outputCol="features", handleInvalid="keep"),
        LogisticRegression(
            featuresCol="features",
            labelCol="label",
            regParam=1.0 / (c * max(n_train, 1)),
            elasticNetParam=0.0,
            standardization=False,
            maxIter=100,
            tol=1e-4,
        ),
    ]
    return Pipeline(stages=stages)


def fit_classifier(prepared: DataFrame, c: float = 1.0) -> PipelineModel:
    """Fit the feature stages and the classifier on the training rows only."""
    train = prepared.where(F.col("split") == "train").withColumn("label", F.col("truthful").cast("double")).persist()
    n_train = train.count()
    model = feature_pipeline(vocabulary_sizes(train), c, n_train).fit(train)
    train.unpersist()
    return model


def predict(model: PipelineModel, prepared: DataFrame) -> DataFrame:
    """Probability of class 1 and the label it implies (1 exactly when the probability exceeds 0.5)."""
    p = vector_to_array(F.col("probability"))[1]
    return model.transform(prepared).select(
        "article_id", "split", "truthful", (p > 0.5).cast("int").alias("prediction"), p.alias("probability")
    )


def classification_metrics(predictions: DataFrame) -> DataFrame:
    """Per split: rows, accuracy, precision, recall and F1 for class 1; 0 for an empty denominator."""
    a, p = F.col("truthful"), F.col("prediction")
    counts = predictions.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((a == 1) & (p == 1)).alias("tp"),
        F.count_if((a == 0) & (p == 1)).alias("fp"),
        F.count_if((a == 1) & (p == 0)).alias("fn"),
        F.count_if((a == 0) & (p == 0)).alias("tn"),
    )

    def ratio(num, den):
        return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

    prec = ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    rec = ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return counts.select(
        "split",
        F.col("rows").cast("bigint").alias("rows"),
        ratio(F.col("tp") + F.col("tn"), F.col("rows")).alias("accuracy"),
        prec.alias("precision"),
        rec.alias("recall"),
        ratio(2 * prec * rec, prec + rec).alias("f1"),
    )


def confusion_matrix(predictions: DataFrame, splits: tuple[str, ...] = ("validation", "test")) -> DataFrame:
    """Four rows per split, every (actual, predicted) pair, zero cells included."""
    a, p = F.col("truthful"), F.col("prediction")
    cells = [(x, y) for x in (0, 1) for y in (0, 1)]
    counts = predictions.agg(
        *[F.count_if((F.col("split") == s) & (a == x) & (p == y)).alias(f"{s}_{x}{y}") for s in splits for x, y in cells]
    )
    grid = F.explode(
        F.array(
            *[
                F.struct(F.lit(s).alias("split"), F.lit(x).alias("actual"), F.lit(y).alias("predicted"), F.col(f"{s}_{x}{y}").cast("bigint").alias("count"))
                for s in splits
                for x, y in cells
            ]
        )
    )
    return counts.select(grid.alias("g")).select("g.*")


def assembled_feature_stats(prepared: DataFrame) -> DataFrame:
    """Size, non-zero count and sum of each article's assembled feature vector.

    Computed from the long-form counts, which hold exactly the vector's non-zero term entries, so
    no dense copy of a wide vector is ever built.
    """
    counts = term_counts(prepared)
    sizes = vocabulary_sizes(prepared)
    onehot = one_hot_subject(prepared)
    n_cat = onehot.select("num_categories").limit(1).collect()
    n_cat = n_cat[0][0] if n_cat else 0
    per_article = counts.groupBy("article_id").agg(
        F.count(F.lit(1)).alias("term_nnz"), F.sum("count").cast("double").alias("term_total")
    )
    d = prepared.join(onehot, "article_id").join(per_article, "article_id", "left")
    parts = [F.coalesce(F.col(c), F.lit(0)) for c in DATE_PARTS]
    has_subject = F.col("subject_index").isNotNull().cast("int")
    return d.select(
        "article_id",
        F.lit(sizes["title"] + sizes["body"] + n_cat + len(DATE_PARTS)).cast("int").alias("size"),
        (F.coalesce(F.col("term_nnz"), F.lit(0)) + has_subject + sum((c != 0).cast("int") for c in parts)).cast("int").alias("nnz"),
        (F.coalesce(F.col("term_total"), F.lit(0.0)) + has_subject + sum(c.cast("double") for c in parts)).alias("total"),
    )


# ---- jobs over a data folder -------------------------------------------------------------


def prepared_articles(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Labelled articles of a data folder with split, term lists and date parts."""
    return prepare_articles(labelled_articles(spark, data_dir), news_text(spark, data_dir), seed)


def model_path(spark: SparkSession) -> str:
    """A new folder for an exported classifier."""
    return new_run_dir(spark, "fake_news_classifier")


def fake_news_classifier_job(spark: SparkSession, data_dir: str, c: float = 1.0, export: str | None = None) -> DataFrame:
    """Fit on training rows, export the pipeline, write predictions and confusion counts, return metrics."""
    prepared = prepared_articles(spark, data_dir).persist()
    model = fit_classifier(prepared, c)
    path = export or model_path(spark)
    model.write().save(path)
    preds = predict(model, prepared.where(F.col("split") != "train"))
    preds.write.parquet(f"{path}_predictions")
    written = spark.read.parquet(f"{path}_predictions")
    confusion_matrix(written).write.parquet(f"{path}_confusion")
    metrics = classification_metrics(written)
    prepared.unpersist()
    return metrics


def classifier_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training rows and label every validation and test article."""
    prepared = prepared_articles(spark, data_dir)
    model = fit_classifier(prepared)
    path = new_run_dir(spark, "classifier_predictions")
    predict(model, prepared.where(F.col("split") != "train")).write.parquet(path)
    return spark.read.parquet(path)


def classification_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 per evaluation split."""
    return classification_metrics(classifier_predictions_job(spark, data_dir)).drop("rows")


def confusion_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual-by-predicted counts per evaluation split."""
    return confusion_matrix(classifier_predictions_job(spark, data_dir))


def classifier_reload_predict_job(spark: SparkSession, data_dir: str, export: str | None = None) -> DataFrame:
    """Label the test rows with an exported pipeline read back from ``export``.

    Without ``export``, the classifier job first fits and exports a model to a new folder.
    """
    path = export
    if path is None:
        path = new_run_dir(spark, "fake_news_classifier")
        fake_news_classifier_job(spark, data_dir, export=path)
    model = PipelineModel.load(path)
    prepared = prepared_articles(spark, data_dir)
    return predict(model, prepared.where(F.col("split") == "test"))


def title_body_term_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title and body term counts against the training vocabularies."""
    return term_counts(prepared_articles(spark, data_dir))


def one_hot_subject_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject index per article for the one-hot feature."""
    return one_hot_subject(prepared_articles(spark, data_dir))


def assemble_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, non-zero count and sum of each article's feature vector."""
    return assembled_feature_stats(prepared_articles(spark, data_dir))
