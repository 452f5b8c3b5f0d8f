"""URL filtering with a bit-parallel wildcard automaton.

Every character of every glob is one bit of a state vector that spans as many 64-bit words as the rules need. One
Shift-And step per URL byte advances all patterns at once, and NumPy vectorizes that step over a block of URLs.
Matching time is linear in the URL length for any pattern, with no backtracking.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm.blocks import TextBlock, map_blocks
from rentlens.llm.corpus import ascii_lower, stored

ALLOW, BLOCK = "allow", "block"
# Limits an automaton's broadcast masks to 64 MB. Rules that do not fit are evaluated in additional passes.
PASS_STATES = 1 << 20
# Number of state words advanced per step. Bounds task memory regardless of the number of rules.
_STEP_WORDS = 1 << 18


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule whose host/path `pattern` matches a path prefix on that host and its subdomains.

    `*` matches any number of bytes and `?` matches one. Wildcards in the host never match part of the path.
    """

    verdict: str
    pattern: str


# Gambling, pharma spam, adult, link farm and tracking hosts, plus paths that contain no prose.
BLOCKLIST = tuple(UrlRule(BLOCK, pattern) for pattern in """
        *casino*/ *poker*/ *-bets.*/ *-pills.*/ *viagra*/ adult-*/ *porn*/ xxx/ spam-*/ *link-farm*/ ads.*/ ads-*/
        */wp-admin/ */wp-login.php */cgi-bin/ */checkout/ */*/checkout/
    """.split())


def compile_masks(patterns: Sequence[str]) -> dict[str, np.ndarray]:
    """Compile host/path globs into Shift-And masks for matching against '.' + host + path.

    A pattern has a start bit and a bit for each byte or `?`. `enter[byte]` marks the states the byte can transition
    to, and `stay[byte]` those with a self-loop from a following `*`. `final` holds each pattern's accepting state.
    """
    globs = [b"*." + pattern.encode() + b"*" for pattern in patterns]
    num_states = sum(len(glob) - glob.count(b"*") + 1 for glob in globs)
    enter, stay = np.zeros((2, 256, num_states // 64 + 1), np.uint64)
    start = np.zeros(num_states // 64 + 1, np.uint64)
    final = []
    state = -1
    for glob in globs:
        state += 1
        start[state // 64] |= _state_bit(state)
        wildcard_mask = np.arange(256) != ord("/")
        for byte in glob:
            if byte == ord("*"):
                stay[wildcard_mask, state // 64] |= _state_bit(state)
                continue
            state += 1
            enter[
                wildcard_mask if byte == ord("?") else byte, state // 64
            ] |= _state_bit(state)
            wildcard_mask[ord("/")] |= byte == ord("/")
        final.append(state)
    return {
        "enter": enter,
        "stay": stay,
        "start": start,
        "final": np.array(final, np.int64),
    }


def find_first_matches(
    urls: pa.Array,
    enter: np.ndarray,
    stay: np.ndarray,
    start: np.ndarray,
    final: np.ndarray,
) -> pa.Array:
    """Return the index of the first pattern that fully matches each URL, or null if none does."""
    block = TextBlock(urls)
    lengths = np.diff(block.offsets) - 1
    accept_mask = np.zeros_like(start)
    matches = np.full(len(urls), -1)
    np.bitwise_or.at(accept_mask, final // 64, _state_bit(final))
    longest_first = np.argsort(-lengths)
    batch_size = max(_STEP_WORDS // len(start), 1)
    for batch in np.split(longest_first, range(batch_size, len(urls), batch_size)):
        states = np.tile(start, (len(batch), 1))
        offsets = block.offsets[batch]
        active_counts = np.searchsorted(-lengths[batch], -np.arange(lengths[batch[0]]))
        for position, count in enumerate(active_counts):
            active_states = states[:count]
            byte = block.data[offsets[:count] + position]
            shifted = active_states << np.uint64(1)
            shifted[:, 1:] |= active_states[:, :-1] >> np.uint64(63)
            states[:count] = shifted & enter[byte] | active_states & stay[byte]
        states &= accept_mask
        word_indices = (states != 0).argmax(axis=1)
        bits = states[np.arange(len(batch)), word_indices]
        lowest_set_bit = word_indices * 64 + np.bitwise_count(
            ~bits & (bits - np.uint64(1))
        )
        matches[batch] = np.where(bits != 0, np.searchsorted(final, lowest_set_bit), -1)
    return pa.array(matches, mask=matches < 0)


def _state_bit(state):
    return np.uint64(1) << np.uint64(state % 64)


def with_best_rule(
    df: DataFrame, output_col: str, host: str, path: str, rules: Sequence[UrlRule]
) -> DataFrame:
    """Add `output_col`, a (pattern, verdict) struct for the longest matching rule, with null fields if none matches.

    Block rules win ties. Any number of rules is supported: the longest go into the first automaton, and each
    additional automaton runs in a separate pass that evaluates only the URLs that are still unmatched.
    """
    ranked_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.pattern), rule.verdict != BLOCK, rule.pattern),
    )
    if invalid := [
        rule
        for rule in ranked_rules
        if "/" not in rule.pattern or rule.verdict not in (ALLOW, BLOCK)
    ]:
        raise ValueError(
            f"A rule needs a host/path pattern and the verdict allow or block: {invalid}"
        )
    spark = df.sparkSession
    url = F.concat(F.lit("."), host, path)
    is_unmatched = F.col(output_col).pattern.isNull()
    first_pass, *remaining_passes = _split_into_passes(ranked_rules)
    df = df.withColumn(output_col, _match_first_rule(spark, url, first_pass))
    for pass_rules in remaining_passes:
        matched = _match_first_rule(spark, F.when(is_unmatched, url), pass_rules)
        df = stored(df, "url-rules").withColumn(
            output_col, F.when(is_unmatched, matched).otherwise(F.col(output_col))
        )
    return df


def _split_into_passes(ranked_rules: Sequence[UrlRule]) -> list[list[UrlRule]]:
    """Split the rules, in order, into one or more passes that each have at most PASS_STATES states or a single rule."""
    passes, used_states = [[]], 0
    for rule in ranked_rules:
        num_states = len(rule.pattern.encode()) + 2
        if passes[-1] and used_states + num_states > PASS_STATES:
            passes, used_states = [*passes, []], 0
        passes[-1].append(rule)
        used_states += num_states
    return passes


def _match_first_rule(
    spark: SparkSession, url: Column, ranked_rules: Sequence[UrlRule]
) -> Column:
    fields = {
        "pattern": [rule.pattern for rule in ranked_rules],
        "verdict": [rule.verdict for rule in ranked_rules],
    }
    rule_table = pa.table(
        {name: pa.array(values, pa.string()) for name, values in fields.items()}
    )
    broadcast_rules = spark.sparkContext.broadcast(
        (rule_table, compile_masks(fields["pattern"]))
    )

    def match_block(urls: pa.Array) -> pa.Array:
        rule_table, masks = broadcast_rules.value
        return (
            rule_table.take(find_first_matches(urls, **masks))
            .to_struct_array()
            .combine_chunks()
        )

    return map_blocks(match_block, "pattern string, verdict string", url)


def canonicalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dots from the host."""
    return F.rtrim(
        F.regexp_replace(F.substring_index(host, "@", -1), r":[0-9]*+\z", ""),
        F.lit("."),
    )


def canonicalize_path(path: Column) -> Column:
    """Percent-decode and lowercase the path, then resolve empty and dot segments. An empty path becomes '/'."""

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.left(
            acc, F.length(acc) - F.length(F.substring_index(acc, "/", -1)) - 1
        )
        child = F.when(segment.isin("", "."), acc).otherwise(
            F.concat(acc, F.lit("/"), segment)
        )
        return F.when(segment == "..", parent).otherwise(child)

    decoded = ascii_lower(
        F.coalesce(F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path)
    )
    trailing_slash = F.when(
        F.substring_index(decoded, "/", -1).isin("", ".", ".."), "/"
    ).otherwise("")
    return F.concat(
        F.aggregate(F.split(decoded, "/"), F.lit(""), resolve_segment), trailing_slash
    )


def evaluate_urls(
    pages: DataFrame,
    policy: Sequence[UrlRule] = (),
    blocklist: Sequence[UrlRule] = BLOCKLIST,
) -> DataFrame:
    """Return page_id, host, path, rule, verdict, canonical_url and listed_as for each page.

    The host runs from the first '://' to '/', '?' or '#', with A-Z lowercased, and the path from there to '?' or
    '#'. The `policy` is matched against them as written, and its best `rule` sets the verdict. If none matches, the
    `blocklist` is matched against the canonical URL, which is unaffected by obfuscation such as ports and
    percent-encoding. All other URLs are allowed.

    A null URL, or one without '://', has an empty host and path. URLs are never truncated, every row is evaluated
    regardless of its id, other columns are ignored, and empty input gives empty output. No shuffle is required.
    """
    url, url_regex = F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)"
    host = ascii_lower(F.regexp_extract(url, url_regex, 1))
    path = F.regexp_extract(url, url_regex, 2)
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    parsed = parsed.withColumns(
        {
            "site": canonicalize_host(F.col("host")),
            "place": canonicalize_path(F.col("path")),
        }
    )
    with_policy_rule = with_best_rule(parsed, "ruled", "host", "path", policy)
    return with_best_rule(
        with_policy_rule, "listed", "site", "place", blocklist
    ).select(
        "page_id",
        "host",
        "path",
        F.col("ruled.pattern").alias("rule"),
        F.coalesce("ruled.verdict", "listed.verdict", F.lit(ALLOW)).alias("verdict"),
        F.concat("site", "place").alias("canonical_url"),
        F.col("listed.pattern").alias("listed_as"),
    )
