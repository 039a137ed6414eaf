"""URL filtering with explicit rules, falling back to a classifier over the URL's words.

Names such as `bestcasinobonus` have no word delimiters. Unigram Viterbi segmentation splits each run
of letters in the host and path into its most likely words, which multinomial naive Bayes then
scores. Word counts and weights are joined as tables, so neither vocabulary has a size limit.
"""

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_max,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    element_at,
    explode,
    flatten,
    greatest,
    least,
    length,
    lit,
    log,
    lower,
    map_from_entries,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    spark_partition_id,
    stack,
    struct,
    substr,
    tanh,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from tillscope.llm.batches import named
from tillscope.operators.skew import LookupTable
from tillscope.sources.scratch import materialize

# Keywords that flag a host as a gambling, adult, pharma spam, advertising or piracy site.
BLOCKED_WORDS = (
    *("casino", "poker", "bets", "betting", "gambling", "jackpot", "slots"),
    *("adult", "porn", "xxx", "escort", "pills", "viagra", "cialis"),
    *("ads", "adserver", "spam", "phishing", "malware", "warez", "keygen"),
)

# A DNS label has at most 63 characters; longer runs in paths are split into chunks of that size.
_LETTER_RUN_PATTERN = r"\p{L}{1,63}"
_MAX_WORD_LENGTH = 24
_ALPHABET_SIZE = 26
# Frequency floor for keywords. At this value a four-letter keyword is split from an adjacent
# out-of-vocabulary word, but a three-letter keyword is not.
_LISTED_FREQUENCY = 2e-5
_ADDRESS_COLUMNS = ["host", "path"]


class Rule(NamedTuple):
    """A rule matching URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


def extract_host_and_path(url: Column) -> list[Column]:
    """Extract the host and path, excluding query and fragment. Both are empty without `://`."""
    parts = (regexp_extract(url, r"://([^/?#]*)([^?#]*)", group) for group in (1, 2))
    host, path = (coalesce(part, lit("")) for part in parts)
    lowercase_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return [lowercase_host.alias("host"), path.alias("path")]


def count_words(df: DataFrame, text: Column) -> DataFrame:
    """Return the `count` of each lowercased `word` in `text`, ignoring markup tags."""
    plain_text = lower(regexp_replace(text, r"<[^<>]*+>", " "))
    words = df.select(
        explode(regexp_extract_all(plain_text, lit(r"\p{L}+"), 0)).alias("word")
    )
    return words.filter(length("word") <= _MAX_WORD_LENGTH).groupBy("word").count()


def _viterbi(run: Column, log_probs: Column, total_count: int) -> Column:
    """Return the most likely segmentation of a letter run.

    Out-of-vocabulary words are scored as sequences of uniformly random letters.
    """

    def append_best_path(best_paths: Column, stop: Column) -> Column:
        def extend_path(path: Column, start: Column) -> Column:
            word = substr(run, start + 1, stop - start)
            oov_log_prob = -math.log(total_count) - (stop - start) * math.log(
                _ALPHABET_SIZE
            )
            score = path["score"] + coalesce(
                try_element_at(log_probs, word), oov_log_prob
            )
            words = array_append(path["words"], word)
            return struct(score.alias("score"), words.alias("words"))

        return array_append(best_paths, array_max(transform(best_paths, extend_path)))

    base_case = array(struct(lit(0), array()))
    initial_paths = base_case.cast("array<struct<score: double, words: array<string>>>")
    best_by_length = aggregate(
        sequence(lit(1), length(run)), initial_paths, append_best_path
    )
    return element_at(best_by_length, -1)["words"]


def segment(
    runs: DataFrame, word_counts: DataFrame, keywords: Sequence[str] = ()
) -> DataFrame:
    """Segment each distinct `run` into `words`.

    `keywords` are included in the vocabulary even if they are missing from `word_counts`.
    """
    counts = materialize(word_counts)
    total_count = max(
        counts.agg(F.sum("count")).first()[0] or 0, round(1 / _LISTED_FREQUENCY)
    )
    run = col("run")

    def get_substrings_at(start: Column) -> Column:
        max_length = least(lit(_MAX_WORD_LENGTH), length(run) - start + 1)
        return transform(sequence(lit(1), max_length), lambda n: substr(run, start, n))

    substrings = flatten(transform(sequence(lit(1), length(run)), get_substrings_at))
    distinct_runs = runs.select(run).distinct()
    lattice = materialize(
        distinct_runs.withColumn("word", explode(array_distinct(substrings)))
    )
    count_lookup = LookupTable(
        counts.join(lattice.select("word").distinct(), "word", "left_semi")
    )
    min_frequency = when(col("word").isin(*keywords), _LISTED_FREQUENCY)
    score = log(greatest(col("count") / total_count, min_frequency))
    edges = collect_list(when(score.isNotNull(), struct("word", score)))
    grouped_by_run = count_lookup.join(lattice, ["word"], "run", "left").groupBy(run)
    log_probs_by_run = grouped_by_run.agg(map_from_entries(edges).alias("known"))
    return log_probs_by_run.select(
        run, _viterbi(run, col("known"), total_count).alias("words")
    )


def tokenize_urls(
    addresses: DataFrame, word_counts: DataFrame, keywords: Sequence[str]
) -> DataFrame:
    """Return one row per `word` in each (host, path), with `part` naming its URL component."""
    parts = stack(lit(2), lit("host"), "host", lit("path"), "path").alias(
        "part", "name"
    )
    runs = addresses.select(*_ADDRESS_COLUMNS, parts).withColumn(
        "run", explode(regexp_extract_all(lower("name"), lit(_LETTER_RUN_PATTERN), 0))
    )
    runs = runs.withColumn("address", xxhash64(*_ADDRESS_COLUMNS))
    segmented = LookupTable(segment(runs, word_counts, keywords)).join(
        runs, ["run"], "address"
    )
    return segmented.select(
        *_ADDRESS_COLUMNS, "address", "part", explode("words").alias("word")
    )


def block_log_odds(
    tokens: DataFrame, labels: DataFrame, smoothing: float = 1.0
) -> DataFrame:
    """Compute the naive Bayes `log_odds` of blocking each address in `labels`.

    `blocked` is null for unlabelled addresses. During training, a word counts once per URL no
    matter how often it repeats. Smoothing is proportional to class size, because uniform smoothing
    would bias every rare word towards the minority class.
    """
    examples = tokens.join(
        labels.filter(col("blocked").isNotNull()), _ADDRESS_COLUMNS
    ).distinct()
    is_blocked = col("blocked")
    class_count_exprs = [
        count_if(is_blocked).alias("bad"),
        count_if(~is_blocked).alias("good"),
    ]
    counts = materialize(examples.groupBy("part", "word").agg(*class_count_exprs))
    blocked_token_count, allowed_token_count = (
        total or 0 for total in counts.agg(F.sum("bad"), F.sum("good")).first()
    )
    blocked_url_count, allowed_url_count = labels.agg(*class_count_exprs).first()

    def smoothed_log_count(count_column: str, class_total: int) -> Column:
        return log(
            col(count_column)
            * ((blocked_token_count + allowed_token_count) / max(class_total, 1))
            + smoothing
        )

    weight = (
        (
            smoothed_log_count("bad", blocked_token_count)
            - smoothed_log_count("good", allowed_token_count)
        )
        .cast("decimal(8,5)")
        .alias("weight")
    )
    weight_lookup = LookupTable(counts.select("part", "word", weight))
    weighted_tokens = weight_lookup.join(tokens, ["part", "word"], "address").select(
        *_ADDRESS_COLUMNS, "weight"
    )
    address_weights = weighted_tokens.unionByName(
        labels.select(*_ADDRESS_COLUMNS), allowMissingColumns=True
    )
    prior = math.log((blocked_url_count + 1) / (allowed_url_count + 1))
    log_odds = prior + coalesce(F.sum("weight").cast("double"), lit(0.0))
    return address_weights.groupBy(*_ADDRESS_COLUMNS).agg(log_odds.alias("log_odds"))


def _best_matching_rule(rules: Sequence[Rule]) -> Column:
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in sorted(
            rules, key=lambda r: (-len(r.host + r.path), r.verdict != "block")
        )
    ]
    return coalesce(*rule_matches, lit(None)).cast(
        "struct<name: string, verdict: string>"
    )


def classify_urls(
    pages: DataFrame,
    word_counts: DataFrame,
    rules: Sequence[Rule] = (),
    examples: DataFrame | None = None,
    blocked_words: Sequence[str] = BLOCKED_WORDS,
) -> DataFrame:
    """Add the `host`, `path`, matched `rule`, `verdict` and `block_probability` for each `url`.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a URL
    is blocked when its predicted probability exceeds 0.5. The classifier is trained on `examples`
    (url, blocked). If `examples` is omitted, it is trained on all pages, labelling a page as
    blocked when its host contains one of the `blocked_words`. `word_counts` is the output of
    `count_words`.

    A null URL, or one without `://`, has an empty host and path and gets the prior. Identical URLs
    get the same verdict, and duplicate rows are preserved. Existing columns with the same name as
    an output column are replaced.
    """
    output_columns = ["host", "path", "rule", "verdict", "block_probability"]
    row = struct(*map(named, pages.drop(*output_columns).columns)).alias("row")
    parsed = pages.select(row, *extract_host_and_path(col("url")))
    raw_labels = parsed.select(
        *_ADDRESS_COLUMNS, lit(None).cast("boolean").alias("blocked")
    )
    if examples is not None:
        raw_labels = raw_labels.union(
            examples.select(*extract_host_and_path(col("url")), "blocked")
        )
    labels = materialize(
        raw_labels.groupBy(*_ADDRESS_COLUMNS).agg(bool_or("blocked").alias("blocked"))
    )
    tokens = materialize(tokenize_urls(labels, word_counts, blocked_words))
    if examples is None:
        keyword_matches = tokens.filter(
            (col("part") == "host") & col("word").isin(*blocked_words)
        )
        raw_labels = labels.fillna(False).union(
            keyword_matches.select(*_ADDRESS_COLUMNS, lit(True))
        )
        labels = materialize(
            raw_labels.groupBy(*_ADDRESS_COLUMNS).agg(
                bool_or("blocked").alias("blocked")
            )
        )

    parsed = parsed.withColumn("origin", spark_partition_id())
    scored = LookupTable(block_log_odds(tokens, labels)).join(
        parsed, _ADDRESS_COLUMNS, "origin"
    )
    rule = _best_matching_rule(rules)
    predicted_verdict = when(col("log_odds") > 0, "block").otherwise("allow")
    return scored.select(
        "row.*",
        *_ADDRESS_COLUMNS,
        rule["name"].alias("rule"),
        coalesce(rule["verdict"], predicted_verdict).alias("verdict"),
        (0.5 + 0.5 * tanh(col("log_odds") / 2)).alias("block_probability"),
    )
