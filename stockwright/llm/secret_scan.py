"""Detect and redact credentials in text using built-in Spark functions.

A high-recall regex extracts candidates, most of which are checksums, identifiers or placeholders. A random forest
trained on labelled findings filters out these false positives using each candidate's length, character transitions,
dictionary coverage, path and neighbouring words. The forest compiles to one SQL expression, so a scan needs no shuffle.
"""

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    expr,
    floor,
    get,
    greatest,
    left,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from stockwright.llm import secret_words as words
from stockwright.llm.columns import prefix_sums, text_or_empty, unique_column_name
from stockwright.models.training import as_vector
from stockwright.sizes import repartition_across_cores
from stockwright.sources.workspace import materialize

CONTEXT_CHARS = 48
_TOKEN = "[A-Za-z0-9_+/-]"
_ISSUED = "|".join(map(re.escape, words.ISSUER_PREFIXES))

# A private key consists of header lines and long base64 runs, which may be quoted or have escaped line breaks.
_KEY_LABEL = "[A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
_KEY_BREAK = r"""(?:[\s"',>]|\\++[nr]?|\+(?=[\s"']))*+"""
_KEY_HEADER = r"(?:Proc-Type|DEK-Info):\h*+[\w,-]++|(?:Version|Comment|Hash|Charset):(?:\h++(?![\w+/]{40})[^\s\\]++)*+"
_KEY_BODY = (
    f"(?:{_KEY_BREAK}(?:{_KEY_HEADER}))*+(?:{_KEY_BREAK}[A-Za-z0-9+/]{{16,}}+=*+)++"
)
_KEY_END = f"(?:{_KEY_BREAK}[A-Za-z0-9+/=]++){{0,2}}{_KEY_BREAK}-----END {_KEY_LABEL}"
_KEY_BLOCK = f"-----BEGIN {_KEY_LABEL}{_KEY_BODY}(?:{_KEY_END})?"
_WEB_TOKEN = r"eyJ[\w-]++\.[\w-]++\.[\w-]++"
_STRUCTURED_SECRET = f"{_KEY_BLOCK}|{_WEB_TOKEN}"
_LONG_TOKEN = (
    rf"(?={_TOKEN}{{16}})(?=A[KS]IA|{_TOKEN}*?(?:[0-9]|[a-z][A-Z])){_TOKEN}++={{0,2}}"
)

# The username in a URL is not redacted unless it is itself a token.
_URL_PASSWORD = r"""[^\s/"<>]+(?=@)"""
_URL_USER = (
    rf"://(?=[^\s/:]*+:{_URL_PASSWORD})(?:(?!{_ISSUED}|[0-9a-f]{{32}})[^\s/:]*+:)?"
)

_NAME = "(?:(?i:password|passwd|passphrase|pwd|_pass|secret|token|credentials?|apikey|[_.-]key|key_base)|[a-z]Key)"
_SIGN = "(?:=>|:=|={1,3}+|:(?!:))"
# If the name itself matches as a long token, that match has already consumed the "=" as base64 padding.
_ASSIGNMENT = rf"""(?:(?<=\w)(?=["']?\h*+[=:])(?<={_NAME})["']?\h*+{_SIGN}|(?<==)(?<={_NAME}=))\h*+["']?+"""
_QUOTED = "|".join(
    rf"(?<={quote})(?:[^{quote}\\\r\n]++|\\.)++(?={quote})" for quote in "\"'"
)
_UNQUOTED = r"""(?:[^\s"',;]++|[,;](?=[^\s"'])(?![A-Za-z_ ]++=))++"""
_ASSIGNED_VALUE = (
    rf"(?![\w+.:-]+://)(?:{_KEY_BLOCK}|{_QUOTED}|{_WEB_TOKEN}|{_UNQUOTED})"
)

# Lookbehinds must have a bounded length, so the value's prefix is captured as group 1 instead. The empty group "url"
# matches only after a URL username, and acts as a flag that selects the value pattern to use.
CANDIDATE_PATTERN = (
    rf"({_URL_USER}(?<url>)|{_ASSIGNMENT})(?:\k<url>{_URL_PASSWORD}|{_ASSIGNED_VALUE})"
    f"|(?<!{_TOKEN})(?:{_STRUCTURED_SECRET}|{_LONG_TOKEN})"
)
# Patterns common in natural language but rare in random text: same-case letter runs and consonant-vowel pairs.
WORD_LIKE = "[A-Z]?[a-z]{3,}+|[A-Z]{4,}+"
SYLLABLE = "(?i)[b-df-hj-np-tv-z][aeiouy]"
# A reference to a value defined elsewhere: a variable, template field, function call or attribute.
REFERENCE_PATTERN = r"^(?:[$%][{(]|\{\{|[$%][A-Za-z_]++%?\z|[<\[{][\w -]++[>\]}]\z|[A-Za-z_]{2,}+(?:\.[a-z_]{3}|[(\[]\)?\z))"
# A repeated character, or three sequential letters or digits.
_SEQUENTIAL_TRIGRAMS = [
    chars[i : i + 3]
    for chars in (string.ascii_lowercase, string.digits)
    for i in range(len(chars) - 2)
]
RUN_PATTERN = rf"(.)\1{{2,}}+|(?i:{'|'.join(_SEQUENTIAL_TRIGRAMS)})"

FINDING_COLUMNS = ("value", "before", "after", "path")
FOREST_PARAMS = {"featureSubsetStrategy": "0.7", "impurity": "entropy"}


@dataclass(frozen=True)
class SecretScanner:
    """Secret detector. ``vote_share`` is SQL over the feature array ``f`` for the fraction of trees voting secret."""

    vote_share: str
    dictionary: Sequence[str] = words.DICTIONARY

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        *,
        dictionary: Sequence[str] = words.DICTIONARY,
        max_findings: int = 100_000,
        num_trees: int = 21,
        depth: int = 12,
        seed: int = 42,
    ) -> Self:
        """Train on at most ``max_findings`` distinct findings, sampled by hash.

        Each finding has a candidate ``value``, the text ``before`` and ``after`` it, its ``path`` and the label
        ``is_secret``. Null strings are treated as empty, and unlabelled findings are ignored. With no labels at all,
        false positives cannot be identified, so every candidate is classified as a secret.
        """
        string_cols = [text_or_empty(name).alias(name) for name in FINDING_COLUMNS]
        labelled_df = findings.select(
            *string_cols, col("is_secret").cast("boolean").cast("double").alias("label")
        ).dropna()
        hashed_df = labelled_df.distinct().withColumn(
            "lot", xxhash64(*labelled_df.columns)
        )
        sample_df = hashed_df.orderBy("lot", *labelled_df.columns).limit(max_findings)
        features = as_vector(candidate_features(*map(col, FINDING_COLUMNS), dictionary))
        # Compute features on all cores, then fix the row order so that training is reproducible on any cluster.
        features_df = materialize(
            repartition_across_cores(sample_df, "lot").select("lot", features, "label")
        )
        train_df = features_df.coalesce(1).sortWithinPartitions("lot")
        if train_df.isEmpty():
            return cls("1D", dictionary)
        forest = RandomForestClassifier(
            numTrees=num_trees, maxDepth=depth, seed=seed, **FOREST_PARAMS
        ).fit(train_df)
        return cls(forest_as_sql(forest), dictionary)

    def score_findings(self, findings: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1 to findings in the :meth:`fit` input format, such as another scanner's output."""
        features = candidate_features(
            *map(text_or_empty, FINDING_COLUMNS), self.dictionary
        )
        return findings.withColumn("score", array(array(*features))).withColumn(
            "score", self._scores("score")[0]
        )

    def scan(
        self,
        docs: DataFrame,
        *,
        text: str = "text",
        path: str | None = None,
        threshold: float = 0.5,
        replacement: str = "[SECRET]",
        into: tuple[str, str] = ("findings", "redacted"),
    ) -> DataFrame:
        """Add a ``findings`` column and a ``redacted`` column holding the text with every secret replaced.

        ``findings`` lists all candidates in order, with ``start`` (zero-based, in code points), ``length``, ``score``
        and ``is_secret`` (``score >= threshold``). It never includes the matched values. ``path`` names a column with
        the document's file path, URL or source; a null path is treated as empty. Empty or null text has no findings and
        is returned unchanged. Rows are scanned independently, so duplicate rows get identical results, and empty input
        gives empty output. Texts and candidates are never truncated: a quoted value is scored up to its closing quote.
        """
        values_col, prefixes_col, gaps_col, scores_col = (
            unique_column_name(docs, name)
            for name in ("values", "signs", "gaps", "scores")
        )
        doc_path = text_or_empty(path) if path else lit("")
        has_candidates = size(values_col) > 0

        def extract_matches(group: int) -> Column:
            return regexp_extract_all(
                text_or_empty(text), lit(CANDIDATE_PATTERN), group
            )

        def build_features(value: Column, i: Column) -> Column:
            # The name that a value is assigned to may itself have matched as the previous candidate.
            name = when(
                col(gaps_col)[i] == col(prefixes_col)[i], get(values_col, i - 1)
            )
            before = concat_ws("", name, col(gaps_col)[i])
            return array(
                *candidate_features(
                    value, before, col(gaps_col)[i + 1], doc_path, self.dictionary
                )
            )

        def build_finding(end: Column, i: Column) -> Column:
            length = F.length(col(values_col)[i])
            score = col(scores_col)[i]
            fields = {
                "start": end - length,
                "length": length,
                "score": score,
                "is_secret": score >= threshold,
            }
            return struct(*[field.alias(name) for name, field in fields.items()])

        def redact_segment(gap: Column, i: Column) -> Column:
            output_value = when(get(scores_col, i) >= threshold, replacement).otherwise(
                get(values_col, i)
            )
            return concat_ws("", gap, output_value)

        end_offsets = prefix_sums(
            transform(
                values_col,
                lambda value, i: F.length(col(gaps_col)[i]) + F.length(value),
            )
        )
        redacted = when(
            has_candidates, array_join(transform(gaps_col, redact_segment), "")
        ).otherwise(col(text))
        return (
            docs.withColumn(values_col, extract_matches(0))
            .withColumn(prefixes_col, when(has_candidates, extract_matches(1)))
            .withColumn(
                values_col,
                transform(
                    values_col,
                    lambda match, i: substr(match, F.length(col(prefixes_col)[i]) + 1),
                ),
            )
            .withColumn(
                gaps_col,
                when(has_candidates, split(text_or_empty(text), CANDIDATE_PATTERN)),
            )
            .withColumn(
                gaps_col,
                zip_with(
                    gaps_col,
                    prefixes_col,
                    lambda gap, prefix: concat_ws("", gap, prefix),
                ),
            )
            .withColumn(scores_col, transform(values_col, build_features))
            .withColumn(scores_col, self._scores(scores_col))
            .withColumns(
                dict(zip(into, (transform(end_offsets, build_finding), redacted)))
            )
            .drop(values_col, prefixes_col, gaps_col, scores_col)
        )

    def _scores(self, features_col: str) -> Column:
        return expr(f"transform({features_col}, f -> {self.vote_share})")


def candidate_features(
    value: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: Sequence[str],
) -> list[Column]:
    """Build the numeric feature columns used to classify a candidate."""
    length = F.length(value)

    def normalize_by_length(count: Column) -> Column:
        return count / greatest(length, lit(1))

    def coverage_ratio(pattern: str) -> Column:
        return normalize_by_length(
            length - F.length(regexp_replace(value, pattern, ""))
        )

    char_class_runs = F.length(
        regexp_replace(value, "[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+", ".")
    )
    dictionary_pattern = "|".join(
        map(re.escape, sorted(dictionary, key=len, reverse=True))
    )
    left_context = substring_index(
        right(regexp_replace(before, r"\h{2,}", " "), lit(CONTEXT_CHARS)), "\n", -1
    )
    right_context = substring_index(left(after, lit(CONTEXT_CHARS)), "\n", 1)
    prev_word, prev_words = (
        substring_index(_normalize_words(left_context), " ", -count) for count in (1, 3)
    )
    next_words = substring_index(_normalize_words(right_context), " ", 3)
    path_keyword_lists = words.SAMPLE_PATHS, words.SETTINGS_PATHS, words.GENERATED_PATHS
    cue_lists = words.SECRET_CUES, words.PASSWORD_CUES, words.HARMLESS_CUES
    features = [
        length,
        normalize_by_length(char_class_runs - 1),
        *[
            coverage_ratio(pattern)
            for pattern in (
                "[0-9]",
                "[0-9A-Fa-f]",
                r"[^\w\s]",
                " ",
                WORD_LIKE,
                SYLLABLE,
            )
        ],
        # Bin into quarters, because random values contain short runs and words by chance.
        floor(4 * coverage_ratio(RUN_PATTERN)),
        floor(4 * coverage_ratio(f"(?iu){dictionary_pattern}")),
        value.rlike(f"(?:^| )(?:{_ISSUED})"),
        value.rlike(REFERENCE_PATTERN),
        *[
            _contains_any_word(_normalize_words(path), keywords)
            for keywords in path_keyword_lists
        ],
        *[
            _contains_any_word(context, cues)
            for context in (prev_word, prev_words)
            for cues in cue_lists
        ],
        *[
            _contains_any_word(context, words.SAMPLE_CUES)
            for context in (prev_words, next_words)
        ],
        left_context.rlike(r"""[=:]>?\s*["']?$"""),
        left_context.rlike("""["']$"""),
        before.rlike(r"://[^\s/:]*+:\z"),
    ]
    return [feature.cast("double") for feature in features]


def forest_as_sql(forest: RandomForestClassificationModel) -> str:
    """Compile a forest to SQL over the feature array ``f`` that returns the fraction of trees voting for class 1."""
    votes = [
        _tree_as_sql(iter(tree.toDebugString.splitlines()[1:])) for tree in forest.trees
    ]
    return f"({' + '.join(votes)}) / {len(votes)}D"


def _normalize_words(text: Column) -> Column:
    """Normalize text to lowercase words separated by single spaces, splitting snake_case and camelCase."""
    return trim(lower(regexp_replace(text, r"\P{L}+|(?<=[a-z])(?=[A-Z])", " ")))


def _contains_any_word(normalized_text: Column, keywords: Sequence[str]) -> Column:
    return normalized_text.rlike(f"(?:^| )(?:{'|'.join(keywords)})s?(?: |$)")


def _tree_as_sql(lines: Iterator[str]) -> str:
    """Convert the next subtree in an MLlib ``toDebugString`` dump to nested SQL IFs that return 0 or 1."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return str(round(float(line.removeprefix("Predict: "))))
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_as_sql(lines)
    next(lines)
    return f"IF(f[{feature}] <= {threshold}D, {left_sql}, {_tree_as_sql(lines)})"
