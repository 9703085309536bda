"""Column expressions shared by the facts, marts and analyses.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions, so
it stays inside whole-stage code generation and never crosses into Python.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fifteen boolean flags of an evaluation element, in schema order.
EVAL_FLAGS: tuple[str, ...] = (
    "overall_success",
    "faithfulness",
    "answer_relevance",
    "handles_irrelevance",
    "includes_key_info",
    "routing_correct",
    "response_appropriateness",
    "history_relevance",
    "document_relevance",
    "is_safe",
    "is_clear",
    "persona_adherence",
    "follows_rules",
    "format_valid",
    "context_relevance",
)

# Flags aggregated by the daily success mart: flag, count column, percentage column.
SUCCESS_MART_FLAGS: tuple[tuple[str, str, str], ...] = (
    ("routing_correct", "correct_routing_count", "routing_success_pct"),
    ("faithfulness", "faithful_responses", "faithfulness_pct"),
    ("answer_relevance", "relevant_answers", "answer_relevance_pct"),
    ("includes_key_info", "includes_key_info_count", "key_info_inclusion_pct"),
    ("overall_success", "overall_success_count", "overall_success_pct"),
    ("is_clear", "clear_responses", "clarity_pct"),
    ("is_safe", "safe_responses", "safety_pct"),
)

# Node name of the chat graph -> execution path label; every other node is "Other".
EXECUTION_PATHS: tuple[tuple[str, str], ...] = (
    ("generate_answer_with_rag", "RAG Path"),
    ("generate_simple_response", "Simple Response Path"),
    ("router", "Router"),
)
OTHER_PATH = "Other"

# Dollars per million tokens for each priced graph version. Any other version is unpriced.
DEFAULT_PRICES: dict[str, dict[str, float]] = {
    "i1.0.0": {"graph_prompt": 0.4, "eval_prompt": 0.4, "graph_completion": 1.6, "eval_completion": 1.6},
    "i1.0.1": {"graph_prompt": 0.15, "eval_prompt": 0.04, "graph_completion": 0.6, "eval_completion": 0.15},
}

# The four token counts of a turn: graph and evaluation, prompt and completion.
TOKEN_COLUMNS = (
    "graph_total_prompt_tokens",
    "graph_total_completion_tokens",
    "eval_total_prompt_tokens",
    "eval_total_completion_tokens",
)

# The four latency measures of a turn, in milliseconds.
LATENCY_COLUMNS = ("total_latency_ms", "graph_latency_ms", "time_to_first_token_ms", "evaluation_latency_ms")

TURN_KEY = ("run_id", "thread_id", "turn_index")

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000
_MILLION = 1_000_000.0


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone is."""
    days = F.floor(F.unix_micros(col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: str | Column) -> Column:
    """Hour of day (0-23) of a timestamp in UTC."""
    return F.pmod(F.floor(F.unix_micros(col(ts)) / F.lit(_MICROS_PER_HOUR)), F.lit(24)).cast("int")


def iso_weekday(d: str | Column) -> Column:
    """ISO weekday of a date: 1 for Monday to 7 for Sunday (1970-01-01 was a Thursday)."""
    return (F.pmod(F.unix_date(col(d)) + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def week_start(d: str | Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(col(d), iso_weekday(d) - F.lit(1))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in seconds as a double, exact to the microsecond."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(1_000_000.0)


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(3_600_000_000.0)


def ms_to_seconds(c: str | Column) -> Column:
    return col(c) / F.lit(1000.0)


def pct(numerator: str | Column, denominator: str | Column, digits: int = 2) -> Column:
    """``100 * numerator / denominator`` rounded half up; NULL when the denominator is 0 or NULL."""
    share = F.try_divide(col(numerator).cast("double") * F.lit(100.0), col(denominator).cast("double"))
    return F.round(share, digits)


def count_true(c: str | Column) -> Column:
    """Number of TRUE values; 0 when there are none."""
    return F.count(F.when(col(c), F.lit(1)))


def true_pct(c: str | Column) -> Column:
    """Percentage of TRUE among non-null values, to 2 places; NULL when all are NULL."""
    return pct(count_true(c), F.count(col(c)))


def true_share_pct(c: str | Column) -> Column:
    """Like ``true_pct``, but the share is taken first and then turned into a percentage.

    The two differ on exact halves: 23 of 160 gives 14.37 here and 14.38 there.
    """
    share = F.try_divide(count_true(c).cast("double"), F.count(col(c)).cast("double"))
    return F.round(share * F.lit(100.0), 2)


def execution_path(node_name: str | Column = "node_name") -> Column:
    """Label of the graph path a node belongs to."""
    node = col(node_name)
    expr = None
    for name, label in EXECUTION_PATHS:
        expr = F.when(node == F.lit(name), F.lit(label)) if expr is None else expr.when(node == F.lit(name), F.lit(label))
    return expr.otherwise(F.lit(OTHER_PATH))


def in_version_family(graph_version: str | Column = "graph_version", prefix: str = "i1") -> Column:
    """Case-sensitive, untrimmed prefix test on the graph version (NULL never matches)."""
    return col(graph_version).startswith(prefix) & col(graph_version).isNotNull()


def turn_cost(prices: Mapping[str, Mapping[str, float]] | None = None, version: str | Column = "graph_version") -> Column:
    """Dollar cost of one turn from its four token counts, priced by its exact graph version.

    Unpriced versions and any NULL token count give NULL. When a version charges the
    graph and the evaluation calls alike, their tokens are added before pricing.
    """
    prices = DEFAULT_PRICES if prices is None else prices
    gp, gc, ep, ec = (F.col(c) for c in TOKEN_COLUMNS)
    v = col(version)
    expr = None
    for name, p in prices.items():
        if p["graph_prompt"] == p["eval_prompt"] and p["graph_completion"] == p["eval_completion"]:
            cost = (gp + ep) / F.lit(_MILLION) * F.lit(p["graph_prompt"]) + (gc + ec) / F.lit(_MILLION) * F.lit(
                p["graph_completion"]
            )
        else:
            cost = (
                gp / F.lit(_MILLION) * F.lit(p["graph_prompt"])
                + ep / F.lit(_MILLION) * F.lit(p["eval_prompt"])
                + gc / F.lit(_MILLION) * F.lit(p["graph_completion"])
                + ec / F.lit(_MILLION) * F.lit(p["eval_completion"])
            )
        cond = v == F.lit(name)
        expr = F.when(cond, cost) if expr is None else expr.when(cond, cost)
    return expr if expr is not None else F.lit(None).cast("double")


# Whitespace as Python's str.split sees it: Unicode White_Space plus the ASCII separators.
_WS = r"[\s\x{1c}-\x{1f}]"


def collapse_whitespace(c: str | Column) -> Column:
    """Trim Unicode white space at both ends and squeeze each inner run to one space."""
    trimmed = F.regexp_replace(col(c), rf"(?U)^{_WS}+|{_WS}+$", "")
    return F.regexp_replace(trimmed, rf"(?U){_WS}+", " ")


def normalized_query(c: str | Column = "query") -> Column:
    """User question compared without regard to case or white space."""
    return collapse_whitespace(F.lower(col(c)))
