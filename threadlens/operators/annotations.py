"""Row-level derived columns: calendar fields, tokens, stance, sentiment and themes."""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    collect_set,
    length,
    lit,
    make_date,
    month,
    size,
    substring,
    transform,
    year,
)

from threadlens.functions.columns import count_occurrences
from threadlens.functions.dates import written_date
from threadlens.functions.lexicon import DEFAULT_LEXICON, Lexicon
from threadlens.functions.sentiment import (
    LexiconColumns,
    Scorer,
    external_score,
    mean_polarity,
    polarity_hits,
)
from threadlens.functions.stance import CONFLICT_STANCE, KeywordVote
from threadlens.functions.text import (
    clean_text,
    remove_stop_words,
    split_words,
    substrings,
    tokenize,
)
from threadlens.operators.terms import StopWords
from threadlens.operators.word_lists import (
    MAX_INLINE_SUBSTRINGS,
    MAX_INLINE_WORDS,
    collect_if_small,
    with_lookup_entries,
)

KEYWORD_PROBE_LENGTH = 8

LexiconSource = Lexicon | DataFrame


def with_calendar(df: DataFrame, ts_col: str = "published_at") -> DataFrame:
    """Add ``date``, ``year`` and ``month`` as written in ``ts_col``; null if parsing fails."""
    dated = df.withColumn("date", written_date(ts_col))
    return dated.withColumns({"year": year("date"), "month": month("date")})


def with_month_start(df: DataFrame) -> DataFrame:
    """Add ``month_start``, the first day of ``year`` and ``month``, for use in time series."""
    return df.withColumn("month_start", make_date("year", "month", lit(1)))


def with_clean_text(df: DataFrame, text_col: str = "text") -> DataFrame:
    return df.withColumn("clean_text", clean_text(text_col))


def prepare_text(
    df: DataFrame, text_col: str = "text", stop_words: StopWords = None
) -> DataFrame:
    """Add ``clean_text``, its tokens in ``words``, and ``filtered_words`` without stop words."""
    tokenized = with_clean_text(df, text_col).withColumn(
        "words", tokenize("clean_text")
    )
    if isinstance(stop_words, DataFrame):
        stop_word_rows = collect_if_small(stop_words, MAX_INLINE_WORDS)
        if stop_word_rows is None:
            filtered_words = F.filter(
                "words", lambda word: ~array_contains("entries.word", word)
            )
            joined = with_lookup_entries(
                tokenized, col("words"), stop_words, col("word")
            )
            return joined.withColumn("filtered_words", filtered_words).drop("entries")
        stop_words = [row["word"] for row in stop_word_rows]
    return tokenized.withColumn(
        "filtered_words", remove_stop_words("words", stop_words)
    )


def _add_stance(cleaned: DataFrame, vote: KeywordVote) -> DataFrame:
    scored = cleaned.withColumn("side_scores", vote.scores("clean_text"))
    return scored.withColumn("stance", vote.winner("side_scores"))


def inline_if_short(lexicon: LexiconSource) -> LexiconSource:
    """Collect a small table into a ``Lexicon`` to avoid a join; return other inputs unchanged."""
    if isinstance(lexicon, Lexicon):
        return lexicon
    entries = collect_if_small(
        lexicon.select("word", "kind", "weight"), MAX_INLINE_WORDS
    )
    return lexicon if entries is None else Lexicon.from_entries(entries)


def _add_sentiment(cleaned: DataFrame, lexicon: LexiconSource) -> DataFrame:
    lexicon = inline_if_short(lexicon)
    if isinstance(lexicon, Lexicon):
        columns = LexiconColumns.constant(lexicon)
    else:
        cleaned = with_lookup_entries(
            cleaned, split_words("clean_text"), lexicon, col("word")
        )
        columns = LexiconColumns.per_row("entries")
    return (
        cleaned.withColumn("_hits", polarity_hits("clean_text", columns))
        .withColumns(
            {"n_hits": size("_hits"), "sentiment_score": mean_polarity("_hits")}
        )
        .drop("_hits", "entries")
    )


def with_stance(
    df: DataFrame, vote: KeywordVote = CONFLICT_STANCE, text_col: str = "text"
) -> DataFrame:
    """Add ``clean_text``, each side's keyword count in ``side_scores``, and ``stance``."""
    return _add_stance(with_clean_text(df, text_col), vote)


def with_sentiment(
    df: DataFrame, lexicon: LexiconSource = DEFAULT_LEXICON, text_col: str = "text"
) -> DataFrame:
    """Add ``clean_text``, the polarity word count ``n_hits``, and ``sentiment_score``.

    ``lexicon`` is a ``Lexicon`` or a DataFrame of (word, kind, weight).
    """
    return _add_sentiment(with_clean_text(df, text_col), lexicon)


def annotate_comments(
    comments: DataFrame,
    lexicon: LexiconSource = DEFAULT_LEXICON,
    vote: KeywordVote = CONFLICT_STANCE,
    text_col: str = "text",
    scorer: Scorer | None = None,
) -> DataFrame:
    """Add calendar, sentiment and stance columns, cleaning the text only once.

    If ``scorer`` is given, it replaces the lexicon and the ``n_hits`` column is omitted.
    """
    cleaned = with_clean_text(comments, text_col)
    if scorer is None:
        scored = _add_sentiment(cleaned, lexicon)
    else:
        scored = cleaned.withColumn(
            "sentiment_score", external_score("clean_text", scorer)
        )
    return with_calendar(_add_stance(scored, vote))


def _joined_theme_scores(cleaned: DataFrame, keywords: DataFrame) -> DataFrame:
    """Score themes by joining keyword prefixes to text substrings, then checking full matches."""
    prefix = substring("keyword", 1, KEYWORD_PROBE_LENGTH)
    prefix_lengths = keywords.agg(collect_set(length(prefix))).first()[0]
    text = col("clean_text")
    matched_themes = F.filter("entries", lambda entry: text.contains(entry["keyword"]))[
        "theme"
    ]
    return (
        with_lookup_entries(cleaned, substrings(text, prefix_lengths), keywords, prefix)
        .withColumn("_found", matched_themes)
        .withColumn("themes", array_distinct("_found"))
        .withColumn(
            "theme_scores",
            transform("themes", lambda name: count_occurrences("_found", name)),
        )
        .drop("entries", "_found")
    )


def with_theme_scores(
    df: DataFrame, keywords: DataFrame, text_col: str = "text"
) -> DataFrame:
    """Add the arrays ``themes`` and ``theme_scores``, the number of matched keywords per theme.

    ``keywords`` is a DataFrame of (keyword, theme). Themes that score 0 may be omitted.
    """
    cleaned = with_clean_text(df, text_col)
    keywords = keywords.select("keyword", "theme")
    keyword_rows = collect_if_small(keywords, MAX_INLINE_SUBSTRINGS)
    if keyword_rows is None:
        return _joined_theme_scores(cleaned, keywords)
    keywords_by_theme = defaultdict(list)
    for keyword, theme in keyword_rows:
        keywords_by_theme[theme].append(keyword)
    vote = KeywordVote(keywords_by_theme)
    scores = vote.scores("clean_text")
    return cleaned.withColumns({"themes": vote.side_names, "theme_scores": scores})
