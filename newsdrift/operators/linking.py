"""Link articles to the tickers whose symbol, official name or alias they mention."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_union,
    bool_or,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    inline,
    inline_outer,
    lit,
    lower,
    sort_array,
    struct,
    transform,
    when,
)

from newsdrift.functions.text import search_form, words_only
from newsdrift.operators.phrase_search import with_phrase_hits

SYMBOL, OFFICIAL, ALIAS = KINDS = ("symbol", "official", "alias")


def search_text(use_body: bool = True) -> Column:
    """Concatenate an article's title, summary and optionally its body, normalized for search."""
    text_cols = ["title", "summary", "text"] if use_body else ["title", "summary"]
    return search_form(concat_ws(" ", *text_cols))


def build_phrase_dictionary(universe: DataFrame) -> DataFrame:
    """Build the search dictionary of distinct `(ticker, kind, phrase)` rows.

    Symbols keep their punctuation. Names keep only words and straight apostrophes, while articles keep all
    punctuation, so 'Tolqa-Zuna' does not match its own spelling. `find_loose_mentions` handles these cases.
    """
    name = lower("name")
    phrase = when(col("kind") == SYMBOL, name).otherwise(words_only(name, keep="'"))
    return (
        _get_ticker_names(universe)
        .select("ticker", "kind", phrase.alias("phrase"))
        .filter("phrase != ''")
        .distinct()
    )


def with_mentioned_tickers(
    articles: DataFrame, universe: DataFrame, use_body: bool = True, loose: bool = False
) -> DataFrame:
    """Add `mentioned`, a sorted array of the tickers each article mentions. Include loose matches if `loose` is set."""
    with_hits = _with_strict_hits(articles, universe, use_body)
    if loose:
        with_hits = _with_loose_hits(with_hits, universe)
    tickers = (
        array_union("_strict.ticker", "_loose.ticker")
        if loose
        else array_distinct("_strict.ticker")
    )
    return with_hits.select(*articles.columns, sort_array(tickers).alias("mentioned"))


def find_mentions(articles: DataFrame, universe: DataFrame) -> DataFrame:
    """Return each article-ticker link, with the kinds of phrase matched and whether it matches without the body."""
    has_body = col("has_body")
    with_hits = with_phrase_hits(
        articles.withColumn("has_body", col("text") != ""),
        build_phrase_dictionary(universe),
        hits=search_text(),
        # Skip the second search when there is no body, since it would repeat the first.
        short_hits=search_form(when(has_body, concat_ws(" ", "title", "summary"))),
    )
    matches_without_body = when(
        has_body, array_contains("short_hits.ticker", col("ticker"))
    ).otherwise(True)
    return (
        # With plain `inline`, Spark would infer a separate filter on `hits` and evaluate the search twice.
        with_hits.select("*", inline_outer("hits"))
        .filter(col("ticker").isNotNull())
        .groupBy(col("id").alias("article_id"), "ticker")
        .agg(
            *(bool_or(col("kind") == kind).alias(f"by_{kind}") for kind in KINDS),
            bool_or(matches_without_body).alias("without_body"),
        )
    )


def find_loose_mentions(articles: DataFrame, universe: DataFrame) -> DataFrame:
    """Return the links from `find_mentions`, plus loose matches that allow any separator between a name's words."""
    with_hits = _with_loose_hits(_with_strict_hits(articles, universe), universe)

    def build_links(tickers: Column, is_strict: bool) -> Column:
        strict_flag = lit(is_strict).alias("found_strictly")
        return transform(
            tickers, lambda ticker: struct(ticker.alias("ticker"), strict_flag)
        )

    strict = array_distinct("_strict.ticker")
    loose_only = array_except("_loose.ticker", "_strict.ticker")
    all_links = concat(build_links(strict, True), build_links(loose_only, False))
    return with_hits.select(col("id").alias("article_id"), inline(all_links))


def audit_phrases(articles: DataFrame, universe: DataFrame) -> DataFrame:
    """For each ticker's phrase, count matching articles, links that depend on it alone, and tickers that share it."""
    dictionary = _ticker_phrases(universe)

    # Hits are sorted by ticker, so another phrase for the same ticker would be adjacent.
    def flag_only_evidence(hit: Column, index: Column) -> Column:
        same_as_prev, same_as_next = (
            get("hits", index + offset)["ticker"].eqNullSafe(hit["ticker"])
            for offset in (-1, 1)
        )
        return hit.withField("is_only_evidence", ~same_as_prev & ~same_as_next)

    hit_counts = (
        with_phrase_hits(articles, dictionary, hits=search_text())
        .select(inline(transform("hits", flag_only_evidence)))
        .groupBy("ticker", "phrase")
        .agg(
            count("*").alias("n_articles"),
            count_if("is_only_evidence").alias("n_only_evidence"),
        )
    )
    ticker_counts = dictionary.groupBy("phrase").agg(count("*").alias("n_tickers"))
    return (
        dictionary.join(hit_counts, ["ticker", "phrase"], "left")
        .join(ticker_counts, "phrase")
        .select("ticker", "phrase", "n_articles", "n_only_evidence", "n_tickers")
        .fillna(0)
    )


def _with_strict_hits(
    articles: DataFrame, universe: DataFrame, use_body: bool = True
) -> DataFrame:
    texts = articles.withColumn("_search_text", search_text(use_body))
    return with_phrase_hits(
        texts, _ticker_phrases(universe), _strict=col("_search_text")
    )


def _with_loose_hits(articles: DataFrame, universe: DataFrame) -> DataFrame:
    """Add `_loose` hits by normalizing both texts and names to words only, then running the regular phrase search."""
    names = _get_ticker_names(universe).filter(col("kind") != SYMBOL)
    phrases = names.select(
        "ticker", words_only(search_form("name")).alias("phrase")
    ).filter("phrase != ''")
    return with_phrase_hits(
        articles, phrases.distinct(), _loose=words_only("_search_text")
    )


def _get_ticker_names(universe: DataFrame) -> DataFrame:
    """Return every configured `(ticker, kind, name)`. Names may be null."""
    names_by_kind = {
        SYMBOL: array("ticker"),
        OFFICIAL: array("official_name"),
        ALIAS: col("aliases"),
    }
    unpivoted = universe.withColumns(names_by_kind).unpivot(
        "ticker", list(KINDS), "kind", "names"
    )
    return unpivoted.select("ticker", "kind", explode("names").alias("name"))


def _ticker_phrases(universe: DataFrame) -> DataFrame:
    return build_phrase_dictionary(universe).select("ticker", "phrase").distinct()
