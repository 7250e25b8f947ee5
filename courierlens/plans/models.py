"""Model-based reports: driver regressions, a ticket reason classifier, an SLA breach scorer,
a parcel-count forecast and text topics.

Training and scoring run on Spark: the regressions are one aggregation pass,
the classifiers and topic model are Spark ML pipelines (distributed
aggregation and tree-aggregated gradients), and the forecast is DataFrame
arithmetic over the daily snapshot table.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    Normalizer,
    OneHotEncoder,
    RegexTokenizer,
    StopWordsRemover,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from courierlens.functions import seconds_between
from courierlens.operators import different_rows, top_n_per_group, union_all
from courierlens.operators.regression import least_squares
from courierlens.plans.common import as_of_literal
from courierlens.plans.issues import build_current_enriched_issues
from courierlens.plans.orders import snapshot_table
from courierlens.plans.tickets import build_first_email_wrapup
from courierlens.rules import CUSTOMER_CSAT_REASONS, DEFAULT_AS_OF, ISSUE_RULES, MERCHANT_NPS_FLAGS
from courierlens.session import checkpoint_root
from courierlens.sources import read_source

COEFFICIENT_SCHEMA = StructType(
    [StructField("term", StringType()), StructField("coefficient", DoubleType()), StructField("rows_used", LongType())]
)


def flag_regression(df: DataFrame, flags: list[str], score: str, low: int, high: int) -> DataFrame:
    """Least-squares weights of 0/1 reason flags on a score, over distinct rows with a valid score and flags."""
    valid = F.col(score).between(low, high)
    for f in flags:
        valid = valid & F.col(f).isin(0, 1)
    training = different_rows(df.where(valid), [*flags, score])
    coef, n = least_squares(training, flags, score)
    rows = [("intercept", float(coef[0]), n)] + [(f, float(c), n) for f, c in zip(flags, coef[1:])]
    return df.sparkSession.createDataFrame(rows, COEFFICIENT_SCHEMA)


def csat_driver_regression(customer_nps: DataFrame) -> DataFrame:
    """Weights of the twelve customer complaint flags on the 1-5 satisfaction score."""
    return flag_regression(customer_nps, [f for f, _ in CUSTOMER_CSAT_REASONS], "csat_score", 1, 5)


def build_csat_driver_regression(spark: SparkSession, root: str) -> DataFrame:
    return csat_driver_regression(read_source(spark, root, "customer_nps"))


def merchant_nps_driver_regression(merchant_nps: DataFrame) -> DataFrame:
    """Weights of the eleven merchant NPS reason flags on the 0-10 NPS score."""
    return flag_regression(merchant_nps, list(MERCHANT_NPS_FLAGS), "nps_score", 0, 10)


def build_merchant_nps_driver_regression(spark: SparkSession, root: str) -> DataFrame:
    return merchant_nps_driver_regression(read_source(spark, root, "merchant_nps"))


# ---------------------------------------------------------------------------------------------------------------
# Ticket reason classifier.

# Words: runs of Unicode letters, marks and digits, so Bengali script keeps its vowel signs.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def _ticket_text(email: DataFrame) -> DataFrame:
    return email.select(
        "ticket_id",
        F.concat_ws(
            " ",
            F.coalesce(F.col("mail_subject"), F.lit("")),
            F.coalesce(F.col("mail_body_500"), F.lit("")),
            F.concat(F.lit("group_"), F.regexp_replace(F.lower(F.coalesce(F.col("mail_group"), F.lit("none"))), r"\s+", "_")),
        ).alias("text"),
    )


def _text_features(num_features: int) -> list:
    return [
        RegexTokenizer(inputCol="text", outputCol="_tokens", pattern=WORD_PATTERN, gaps=False, toLowercase=True),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features),
    ]


def labelled_tickets(email: DataFrame, first_wrapups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(tickets with a non-empty first wrap-up reason as label, tickets without a wrap-up), one row per ticket id."""
    labels = (
        first_wrapups.where(F.col("ticket_id").isNotNull() & F.col("sr_reason").isNotNull() & (F.col("sr_reason") != ""))
        .groupBy("ticket_id")
        .agg(F.min("sr_reason").alias("label"))
    )
    tickets = _ticket_text(email.dropDuplicates(["ticket_id"]))
    wrapped = first_wrapups.where(F.col("ticket_id").isNotNull()).select("ticket_id").distinct()
    labelled = tickets.join(labels, "ticket_id")
    unlabelled = tickets.join(wrapped, "ticket_id", "left_anti")
    return labelled, unlabelled


def fit_reason_classifier(labelled: DataFrame, num_features: int = 1 << 18, smoothing: float = 1.0):
    """Multinomial naive Bayes over hashed word counts of subject, body and mail group."""
    indexer = StringIndexer(inputCol="label", outputCol="_label", handleInvalid="keep")
    nb = NaiveBayes(featuresCol="_tf", labelCol="_label", smoothing=smoothing, modelType="multinomial")
    return Pipeline(stages=[indexer, *_text_features(num_features), nb]).fit(labelled)


def ticket_reason_classifier(email: DataFrame, first_wrapups: DataFrame) -> DataFrame:
    """Predicted service reason, with its posterior probability, for every ticket without a wrap-up."""
    labelled, unlabelled = labelled_tickets(email, first_wrapups)
    model = fit_reason_classifier(labelled)
    labels = model.stages[0].labelsArray[0]
    scored = model.transform(unlabelled)
    label_of = F.array(*[F.lit(x) for x in labels])
    return scored.select(
        "ticket_id",
        F.element_at(label_of, F.col("prediction").cast("int") + 1).alias("predicted_sr_reason"),
        F.array_max(vector_to_array("probability")).alias("probability"),
    )


def build_ticket_reason_classifier(spark: SparkSession, root: str) -> DataFrame:
    return ticket_reason_classifier(read_source(spark, root, "email"), build_first_email_wrapup(spark, root))


# ---------------------------------------------------------------------------------------------------------------
# SLA breach scorer.

SLA_FEATURES = ("final_group", "zone_name", "responsible_hub", "issue_raised_by", "merchant_type", "issue_type", "created_hour")


def _sla_frame(enriched: DataFrame) -> DataFrame:
    cols = [F.coalesce(F.col(c).cast("string"), F.lit("(none)")).alias(c) for c in SLA_FEATURES if c != "created_hour"]
    return enriched.select(
        "issue_id",
        "issue_created_at",
        "resolution_date",
        "custom_issue_status",
        "custom_sla_status",
        *cols,
        F.hour("issue_created_at").cast("string").alias("created_hour"),
    )


def fit_sla_model(closed: DataFrame, reg: float = 0.01):
    """Logistic regression on one-hot issue attributes and the hours open, labelled by whether the closed issue breached."""
    indexer = StringIndexer(
        inputCols=list(SLA_FEATURES), outputCols=[f"_{c}_i" for c in SLA_FEATURES], handleInvalid="keep"
    )
    encoder = OneHotEncoder(inputCols=[f"_{c}_i" for c in SLA_FEATURES], outputCols=[f"_{c}_v" for c in SLA_FEATURES], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[*[f"_{c}_v" for c in SLA_FEATURES], "_hours_open"], outputCol="_features")
    lr = LogisticRegression(featuresCol="_features", labelCol="_label", regParam=reg, maxIter=100)
    return Pipeline(stages=[indexer, encoder, assembler, lr]).fit(closed)


def sla_breach_predictor(current_enriched: DataFrame, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """Chance that each open issue breaches the 48-hour SLA, learnt from closed issues.

    Closed: resolved after the placeholder floor and not before creation.  Each
    closed issue is learnt from as it stood after 0, 12, 24 and 36 hours, if it was
    open then, so the hours an issue has been open count.  Open: every pending
    issue, with or without a placeholder date.  Issues already past 48 hours keep
    their predicted chance and are flagged as breached now.  An issue whose lookups
    conflict is scored once, under the first of its zones and categories.
    """
    frame = _sla_frame(current_enriched)
    frame = frame.groupBy("issue_id").agg(F.min(F.struct(*[c for c in frame.columns if c != "issue_id"])).alias("_row")).select("issue_id", "_row.*")
    res = F.col("resolution_date")
    closed = frame.where((F.col("custom_issue_status") == "Solved") & (res >= F.col("issue_created_at"))).withColumn(
        "_label", (F.col("custom_sla_status") == "SLA Breached").cast("double")
    )
    taken = seconds_between(F.col("issue_created_at"), res) / 3600
    closed = closed.withColumn("_hours_open", F.explode(F.array(*map(F.lit, (0.0, 12.0, 24.0, 36.0))))).where(
        (F.col("_hours_open") == 0) | (taken > F.col("_hours_open"))
    )
    so_far = seconds_between(F.col("issue_created_at"), as_of_literal(as_of)) / 3600
    open_issues = frame.where(F.col("custom_issue_status") == "Pending").withColumn(
        "_hours_open", F.least(F.lit(float(ISSUE_RULES.sla_hours)), F.greatest(F.lit(0.0), so_far))
    )
    model = fit_sla_model(closed)
    scored = model.transform(open_issues)
    return scored.select(
        "issue_id",
        "issue_created_at",
        *[c for c in SLA_FEATURES if c != "created_hour"],
        vector_to_array("probability")[1].alias("breach_probability"),
        (F.col("custom_sla_status") == "SLA Breached").alias("breached_now"),
    )


def build_sla_breach_predictor(spark: SparkSession, root: str, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    return sla_breach_predictor(build_current_enriched_issues(spark, root, as_of), as_of)


# ---------------------------------------------------------------------------------------------------------------
# Parcel-count forecast.


def parcel_count_forecast(snapshots: DataFrame, horizon_days: int = 28, half_life_days: float = 28.0) -> DataFrame:
    """Daily parcel counts for the ``horizon_days`` after the last snapshot date.

    Each forecast day takes the mean count of the same weekday over the whole
    history, in which a day counts half as much for every ``half_life_days`` that
    it lies back.  All inputs are one row per date; the work is aggregates and joins.
    """
    daily = snapshots.where(F.col("lm_received_date").isNotNull() & F.col("parcel_count").isNotNull()).select(
        F.col("lm_received_date").alias("d"), F.col("parcel_count").cast("double").alias("y")
    )
    last = daily.agg(F.max("d").alias("_last"))
    weighted = daily.crossJoin(last).select(  # one row
        F.dayofweek("d").alias("weekday"), "y", F.pow(F.lit(0.5), F.datediff("_last", "d") / half_life_days).alias("_w")
    )
    sums = weighted.groupBy("weekday").agg(
        F.sum("_w").alias("_w"), F.sum(F.col("_w") * F.col("y")).alias("_y"), F.sum(F.col("_w") * F.col("y") ** 2).alias("_yy"),
        F.count(F.lit(1)).alias("basis_days"),
    )
    mean = F.col("_y") / F.col("_w")
    profile = sums.select(
        "weekday", "basis_days", mean.alias("_wd_mean"), F.sqrt(F.greatest(F.lit(0.0), F.col("_yy") / F.col("_w") - mean**2)).alias("_wd_std")
    )
    future = last.select(F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("_k"), "_last").select(
        F.date_add("_last", F.col("_k")).alias("forecast_date")
    ).withColumn("weekday", F.dayofweek("forecast_date"))
    return future.join(profile, "weekday", "left").select(
        "forecast_date",
        "weekday",
        F.col("_wd_mean").alias("forecast_count"),
        F.greatest(F.lit(0.0), F.col("_wd_mean") - 1.96 * F.coalesce(F.col("_wd_std"), F.lit(0.0))).alias(
            "lower_95"
        ),
        (F.col("_wd_mean") + 1.96 * F.coalesce(F.col("_wd_std"), F.lit(0.0))).alias("upper_95"),
        F.coalesce(F.col("basis_days"), F.lit(0)).cast("bigint").alias("basis_days"),
    )


def build_parcel_count_forecast(spark: SparkSession, root: str) -> DataFrame:
    return parcel_count_forecast(snapshot_table(spark, root))


# ---------------------------------------------------------------------------------------------------------------
# Text topics.


def topic_texts(email: DataFrame, customer_nps: DataFrame, merchant_nps: DataFrame) -> DataFrame:
    """Free texts to group: ticket subject and body, and both audiences' survey remarks."""
    tickets = email.dropDuplicates(["ticket_id"]).select(
        F.lit("ticket").alias("source"),
        F.col("ticket_id").cast("string").alias("doc_id"),
        F.concat_ws(" ", F.col("mail_subject"), F.col("mail_body_500")).alias("text"),
    )

    def remarks(df: DataFrame, source: str, id_col: str, remark_cols: list[str]) -> DataFrame:
        return df.select(
            F.lit(source).alias("source"), F.col(id_col).cast("string").alias("doc_id"), F.concat_ws(" ", *remark_cols).alias("text")
        ).distinct()  # a resubmitted response keeps each of its texts

    texts = union_all(
        [
            tickets,
            remarks(customer_nps, "customer_survey", "campaign_id", ["additoinal_csat_remarks_500", "additoinal_nps_remarks_500"]),
            remarks(merchant_nps, "merchant_survey", "campaign_answer_id", ["additoinal_msat_remarks_500", "additoinal_nps_remarks_500"]),
        ]
    )
    return texts.where(F.length(F.trim("text")) > 0)


# Texts whose vectors a task of the topic model holds, about.
TEXTS_PER_TASK = 20_000


def spread_texts(texts: DataFrame) -> DataFrame:
    """Deal texts into stored partitions of bounded size, as every pass of the model reads them; few texts stay as they are."""
    parts = -(-texts.count() // TEXTS_PER_TASK)
    if parts <= 1:
        return texts
    checkpoint_root(texts.sparkSession)
    return texts.repartition(parts, "source", "doc_id", "text").checkpoint()


def ticket_topic_clusters(texts: DataFrame, k: int = 12, num_features: int = 1 << 16, seed: int = 7, top_terms: int = 8) -> DataFrame:
    """Group texts into ``k`` topics by k-means over unit-length TF-IDF vectors (cosine geometry).

    English function words are dropped before weighting; other scripts, Bengali included, keep every word.

    Output: source, doc_id, topic, and the topic's most frequent words.
    """
    texts = spread_texts(texts)
    tokenizer = RegexTokenizer(inputCol="text", outputCol="_raw_tokens", pattern=WORD_PATTERN, gaps=False, toLowercase=True)
    stop_words = StopWordsRemover(inputCol="_raw_tokens", outputCol="_tokens", stopWords=StopWordsRemover.loadDefaultStopWords("english"))
    pipeline = Pipeline(
        stages=[
            tokenizer,
            stop_words,
            HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features),
            IDF(inputCol="_tf", outputCol="_tfidf"),
            Normalizer(inputCol="_tfidf", outputCol="_unit"),
            KMeans(featuresCol="_unit", predictionCol="topic", k=k, seed=seed, maxIter=30),
        ]
    )
    assigned = pipeline.fit(texts).transform(texts).select("source", "doc_id", "topic", "_tokens")
    # Describe each topic by words frequent in it but not in every topic: count x log(k / topics using the word).
    words = (
        assigned.select("topic", F.explode("_tokens").alias("word"))
        .groupBy("topic", "word")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    spread = words.groupBy("word").agg(F.count(F.lit(1)).alias("_topics"))
    scored = words.join(spread, "word").withColumn("_score", F.col("_n") * F.log(F.lit(float(k)) / F.col("_topics")))
    best = top_n_per_group(scored.where(F.col("_score") > 0), ["topic"], [F.col("_score").desc(), F.col("word").asc()], top_terms)
    terms = best.groupBy("topic").agg(
        F.transform(F.sort_array(F.collect_list(F.struct(-F.col("_score"), F.col("word")))), lambda s: s["word"]).alias("topic_terms")
    )
    return assigned.join(terms, "topic", "left").select("source", "doc_id", F.col("topic").cast("int").alias("topic"), "topic_terms")


def build_ticket_topic_clusters(spark: SparkSession, root: str) -> DataFrame:
    texts = topic_texts(*[read_source(spark, root, t) for t in ("email", "customer_nps", "merchant_nps")])
    return ticket_topic_clusters(texts)
