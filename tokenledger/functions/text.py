"""Prompt text rules: keyword category, features, complexity and the placeholder response."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, functions as F

from tokenledger.functions.values import col

# Keyword rules for prompt categories, tested in this order on the lower-cased
# text; the first rule with any matching substring wins, else "general_qa".
CATEGORY_RULES = [
    ("code_generation", ["write", "create", "generate", "function", "class"]),
    ("code_debugging", ["fix", "debug", "error", "bug"]),
    ("explanation", ["explain", "what is", "how does"]),
    ("translation", ["translate", "translation"]),
    ("summarization", ["summarize", "summary"]),
    ("writing", ["draft", "compose", "email", "letter"]),
    ("analysis", ["analyze", "analysis", "sentiment"]),
    ("comparison", ["compare", "difference", "vs", "versus"]),
]
FALLBACK_CATEGORY = "general_qa"
CATEGORIES = [name for name, _ in CATEGORY_RULES] + [FALLBACK_CATEGORY]
# The eight categories prompts are labelled with (the keyword rules add general_qa).
LABELLED_CATEGORIES = [name for name, _ in CATEGORY_RULES]

# Words counted by question_words, each at most once, as substrings.
QUESTION_WORDS = ["what", "why", "how", "when", "where", "who", "which"]

# White space that separates words: the characters Python's str.split() splits on.
WHITESPACE_CLASS = (r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")
WORD_PATTERN = f"[^{WHITESPACE_CLASS}]+"
BLANK_PATTERN = f"^[{WHITESPACE_CLASS}]*\\z"

# Complexity the prompt generator gives each category.
CATEGORY_COMPLEXITY = {
    "translation": "low",
    "explanation": "high",
    "analysis": "high",
    "code_generation": "medium",
    "code_debugging": "medium",
    "summarization": "medium",
    "writing": "medium",
    "comparison": "medium",
}

# Token-count complexity buckets: below 200 low, below 800 medium, else high.
LOW_TOKENS, HIGH_TOKENS = 200, 800


def _any_substring(text: Column, words: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [text.contains(w) for w in words])


def classify_category(text: str | Column) -> Column:
    """Category by the ordered keyword rules; NULL text gives NULL.

    The first condition tests the lower-cased text itself, so the lowering is
    evaluated unconditionally and Spark computes it once for all the rules
    (subexpressions only in later branches would be recomputed per rule).
    """
    lowered = F.lower(col(text))
    expr = F.when(lowered.isNull(), F.lit(None).cast("string"))
    for name, words in CATEGORY_RULES:
        expr = expr.when(_any_substring(lowered, words), name)
    return expr.otherwise(FALLBACK_CATEGORY)


def word_count(text: str | Column) -> Column:
    """Maximal runs of non-white-space characters; 0 for empty text."""
    return F.regexp_count(col(text), F.lit(WORD_PATTERN)).cast("int")


def is_blank(text: str | Column) -> Column:
    """Empty or only white space."""
    return col(text).rlike(BLANK_PATTERN)


def strip_space(text: str | Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(col(text), f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+\\z", "")


def has_code_block(text: str | Column) -> Column:
    return col(text).contains("```")


def has_url(text: str | Column) -> Column:
    """``http://`` or ``https://``, case-sensitively."""
    text = col(text)
    return text.contains("http://") | text.contains("https://")


def question_words(text: str | Column) -> Column:
    """How many of the question words occur in the lower-cased text (0 to 7)."""
    lowered = F.lower(col(text))
    return reduce(lambda a, b: a + b,
                  [lowered.contains(w).cast("int") for w in QUESTION_WORDS]).cast("int")


def prompt_features(text: str | Column) -> Column:
    """A struct of token_count, char_count, has_code_block, has_url, question_words, category.

    Every field is NULL for NULL text. The struct is built unconditionally so
    the fields share one evaluation of the lower-cased text.
    """
    text = col(text)
    return F.struct(
        word_count(text).alias("token_count"),
        F.length(text).cast("int").alias("char_count"),
        has_code_block(text).alias("has_code_block"),
        has_url(text).alias("has_url"),
        question_words(text).alias("question_words"),
        classify_category(text).alias("category"),
    )


def token_complexity(tokens: str | Column) -> Column:
    """low below 200 tokens, medium below 800, high otherwise; NULL stays NULL."""
    tokens = col(tokens)
    return (F.when(tokens < LOW_TOKENS, "low")
            .when(tokens < HIGH_TOKENS, "medium")
            .when(tokens >= HIGH_TOKENS, "high"))


def category_complexity(category: str | Column) -> Column:
    """The generator's complexity for an exact category label; anything else is NULL."""
    category = col(category)
    expr = None
    for level in ("low", "medium", "high"):
        names = [c for c, lv in CATEGORY_COMPLEXITY.items() if lv == level]
        cond = category.isin(names)
        expr = F.when(cond, level) if expr is None else expr.when(cond, level)
    return expr


PLACEHOLDER_PREFIX, PLACEHOLDER_SUFFIX, PLACEHOLDER_CHARS = "[Response to: ", "...]", 50


def response_placeholder(text: str | Column) -> Column:
    """'[Response to: ' + first 50 code points + '...]'; NULL text gives NULL."""
    return F.concat(F.lit(PLACEHOLDER_PREFIX), F.substring(col(text), 1, PLACEHOLDER_CHARS),
                    F.lit(PLACEHOLDER_SUFFIX))
