"""Token-level statistics and bag-of-words models of next-day returns."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, HashingTF
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array_distinct,
    array_prepend,
    avg,
    col,
    count,
    count_if,
    date_sub,
    exp,
    explode,
    expr,
    get,
    inline,
    lit,
    regexp_extract_all,
    struct,
    transform,
    unwrap_udt,
    when,
)

from newsdrift.functions.aggregates import total
from newsdrift.functions.text import search_form
from newsdrift.functions.times import to_day
from newsdrift.operators.baseline import target
from newsdrift.operators.horizons import went_up
from newsdrift.operators.returns import forward_returns
from newsdrift.operators.sentiment import (
    filter_scorable_articles,
    with_lexicon_tokens,
    scoring_text,
)
from newsdrift.operators.tags import explode_tags
from newsdrift.schemas import INT, build_schema
from newsdrift.scratch import materialize, new_scratch_path

TEST_DAYS = 90

# The bag-of-words model uses feature hashing. The cost of a training iteration grows with the number of features, so
# that number scales with the vocabulary size; beyond the cap, hash collisions increase.
WEIGHTS_PER_WORD, MAX_WEIGHTS = 4, 2**20
_MIN_WEIGHTS = 2**10

# Prior standard deviation of a word's weight, in log-odds. Returns are noisy, so words are strongly regularized.
WORD_PRIOR = 0.05

# The token weight fit converges when an iteration reduces the summed loss by less than this.
_LOSS_TOLERANCE = 1e-7

_NULL_DOUBLE = "cast(null as double)"


def returns_by_token(
    articles: DataFrame, prices: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Aggregate each lexicon token's occurrence counts and the next-day returns of the articles containing it."""
    returns = (
        forward_returns(explode_tags(articles, repeats=True), prices)
        .groupBy("article_id")
        .agg(
            count("*").alias("n"),
            F.sum("ret_1d").alias("sum"),
            count_if(went_up("ret_1d")).alias("n_up"),
        )
    )

    def flag_first_occurrence(token: Column, index: Column) -> Column:
        return struct(
            token.alias("token"),
            (~token.eqNullSafe(get("tokens", index - 1))).alias("is_first"),
        )

    def sum_once_per_article(column: str) -> Column:
        return F.sum(when(col("is_first"), col(column)))

    token_stats = (
        with_lexicon_tokens(filter_scorable_articles(articles), lexicon)
        .join(returns, "article_id", "left")
        .select("n", "sum", "n_up", inline(transform("tokens", flag_first_occurrence)))
        .groupBy("token")
        .agg(
            count("*").alias("n_occurrences"),
            count_if("is_first").alias("n_articles"),
            sum_once_per_article("n").alias("n_rows"),
            (sum_once_per_article("sum") / sum_once_per_article("n")).alias(
                "mean_ret_1d"
            ),
            (sum_once_per_article("n_up") / sum_once_per_article("n")).alias(
                "share_up"
            ),
        )
    )
    return lexicon.join(token_stats, "token", "left").fillna(
        0, ["n_occurrences", "n_articles", "n_rows"]
    )


def fit_token_weights(
    articles: DataFrame, prices: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Fit a logistic regression of next-day direction on lexicon token counts and return each token's weight.

    The objective is the summed logistic loss plus half the sum of squared weights. Examples with the same
    tokens and target are first aggregated into one weighted row, so each iteration processes far fewer rows.
    """
    tags = explode_tags(
        with_lexicon_tokens(filter_scorable_articles(articles), lexicon), repeats=True
    )
    examples = materialize(
        forward_returns(tags, prices)
        .groupBy("tokens", target())
        .agg(count("*").alias("n"))
    )
    token_counts = (
        examples.select("n", explode(array_distinct("tokens")).alias("token"))
        .groupBy("token")
        .agg(F.sum("n").alias("n_rows"))
    )
    report = lexicon.join(token_counts, "token", "left").fillna(0, ["n_rows"])

    n_examples, n_positive = examples.agg(
        total("n"), total(col("n") * col("target"))
    ).first()
    if not 0 < n_positive < n_examples:
        return report.withColumns(
            {"weight": expr(_NULL_DOUBLE), "intercept": expr(_NULL_DOUBLE)}
        )

    vectorizer = _build_count_vectorizer(token_counts.select("token"), "tokens")
    # Spark averages the loss, so a penalty of 1/n on unstandardized features equals a penalty of 1 on the summed loss.
    regression = LogisticRegression(
        labelCol="target", weightCol="n", standardization=False, regParam=1 / n_examples
    )
    lr_model = (
        regression.setTol(_LOSS_TOLERANCE / n_examples)
        .setMaxIter(500)
        .fit(vectorizer.transform(examples))
    )
    weights = _weights_to_lexicon(
        articles.sparkSession, vectorizer, lr_model.coefficients.toArray()
    ).toDF("token", "weight")
    report_with_weights = report.join(weights, "token", "left").fillna(0.0, ["weight"])
    return report_with_weights.withColumn("intercept", lit(lr_model.intercept))


def predict_from_wording(dataset: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Predict the probability of a next-day gain for the last `test_days`, training on outcomes known before then.

    The logistic regression uses sentiment and the presence of each word, with no minimum frequency. Only the word
    features are strongly regularized, so the model falls back on sentiment when they carry little signal.
    """
    words = array_distinct(
        regexp_extract_all(search_form(scoring_text()), lit(r"\p{L}+"), 0)
    )
    examples = materialize(
        dataset.select(
            "article_id",
            "ticker",
            "sentiment",
            target(),
            "published_at",
            "p1_date",
            words.alias("words"),
        )
    )
    cutoff = lit(
        examples.agg(date_sub(F.max(to_day("published_at")), test_days)).first()[0]
    )
    train = examples.filter(to_day("p1_date") < cutoff)
    test = examples.filter(to_day("published_at") >= cutoff)
    columns = ["article_id", "ticker", "sentiment", "target"]

    n_examples, base_rate = train.agg(count("*"), avg("target")).first()
    if base_rate in (None, 0, 1):
        return test.select(*columns, expr(_NULL_DOUBLE).alias("probability"))

    n_words = (
        train.select(explode("words").alias("word"))
        .agg(approx_count_distinct("word"))
        .first()[0]
    )
    n_features = min(max(WEIGHTS_PER_WORD * n_words, _MIN_WEIGHTS), MAX_WEIGHTS)
    hasher = HashingTF(
        numFeatures=n_features, binary=True, inputCol="words", outputCol="hashed"
    )
    # All features share one penalty, so scale sentiment up to give it the same effective penalty as in the baseline.
    scaled_sentiment = col("sentiment") / WORD_PRIOR

    # Spark averages the loss, so the penalty is divided by the number of examples.
    regression = LogisticRegression(
        labelCol="target",
        standardization=False,
        regParam=1 / (WORD_PRIOR**2 * n_examples),
    )
    lr_model = regression.fit(_feature_table(hasher.transform(train), scaled_sentiment))
    # Score manually: the fitted model references the session, which is not serializable once it has observed metrics.
    weights = lr_model.coefficients.toArray()
    scaler = ElementwiseProduct(
        scalingVec=weights[1:], inputCol="hashed", outputCol="terms"
    )
    terms = unwrap_udt("terms")["values"]
    base_log_odds = scaled_sentiment * float(weights[0]) + lr_model.intercept
    log_odds = aggregate(terms, base_log_odds, lambda acc, term: acc + term)
    probability = F.round(1 / (1 + exp(-log_odds)), 8).alias("probability")
    return scaler.transform(hasher.transform(test)).select(*columns, probability)


def _feature_table(examples: DataFrame, first_feature: Column) -> DataFrame:
    """Return each example's `target` and `features`, prepending `first_feature` to the sparse vector `hashed`.

    `VectorAssembler` would add a name per feature to the schema metadata, which every task would deserialize on every
    training iteration. To avoid that, the vectors are written in their Parquet representation and read back.
    """
    hashed = unwrap_udt("hashed")
    scratch_path = new_scratch_path(examples.sparkSession, "features")
    features = struct(
        hashed["type"].alias("type"),
        (hashed["size"] + 1).alias("size"),
        array_prepend(transform(hashed["indices"], lambda index: index + 1), 0).alias(
            "indices"
        ),
        array_prepend(hashed["values"], first_feature).alias("values"),
    )
    examples.select("target", features.alias("features")).write.parquet(scratch_path)
    return examples.sparkSession.read.schema(
        build_schema(target=INT, features=VectorUDT())
    ).parquet(scratch_path)


def _build_count_vectorizer(
    vocabulary: DataFrame, input_col: str
) -> CountVectorizerModel:
    """Build a vectorizer with one feature per word. Spark needs at least one, so ' ' is a non-matching placeholder."""
    words = sorted(word for (word,) in vocabulary.collect()) or [" "]
    return CountVectorizerModel.from_vocabulary(
        words, inputCol=input_col, outputCol="features"
    )


def _weights_to_lexicon(
    spark: SparkSession, vectorizer: CountVectorizerModel, weights: Sequence[float]
) -> DataFrame:
    return spark.createDataFrame(
        pa.table({"token": vectorizer.vocabulary, "valence": weights})
    )
