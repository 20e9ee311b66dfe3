"""URL allowlists and blocklists, matched through hashed host-suffix and path-prefix expressions.

A rule specifies a host and a path prefix. Each URL is expanded into the few expressions that could match a rule, so
matching is an equi-join whose cost does not depend on the number of rules. The join key is a short prefix of each
expression's digest; the full digest then confirms the match. Only built-in DataFrame functions are used.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.functions.text import quoted, sql_string
from bordereau.operators.skew import salted_join
from bordereau.sources.scratch import materialize_sized

ALLOW, BLOCK = "allow", "block"
PREFIX_BYTES = 4

# A compiled rule takes about 120 bytes in a hash table regardless of its length; its digest prefix alone about 30.
MAX_BROADCAST_RULES = 250_000
MAX_BROADCAST_PREFIXES = 4_000_000

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Match precedence is packed into one integer: rule length, then host length, then the block flag.
_LENGTH_SHIFT = 32


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return _lower_ascii(
        F.coalesce(F.regexp_extract(url, _HOST_PATH_PATTERN, 1), F.lit(""))
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if absent."""
    return F.coalesce(F.regexp_extract(url, _HOST_PATH_PATTERN, 2), F.lit(""))


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a ``UrlFilter`` rules DataFrame from a small list of ``(verdict, host, path)`` tuples."""
    values_sql = ", ".join(f"({', '.join(map(sql_string, rule))})" for rule in rules)
    return spark.sql(
        f"SELECT inline(CAST(array({values_sql}) AS array<struct<verdict:string, host:string, path:string>>))"
    )


class UrlFilter:
    """A URL matcher compiled from a rules table (``verdict``, ``host``, ``path``) of any size.

    A rule matches its host and all subdomains if the URL's path starts with the rule's path; a null path is treated as
    empty. The longest matching rule wins, with ties broken by the longer host and then in favour of blocking. Rules
    with a null host or verdict are ignored. URLs that match no rule get the ``default`` verdict.
    """

    def __init__(
        self, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = PREFIX_BYTES
    ):
        if default not in (ALLOW, BLOCK) or not 1 <= prefix_bytes <= 7:
            raise ValueError(
                f"the default must be {ALLOW} or {BLOCK}, and a prefix one to seven bytes"
            )
        self.default = default
        self.prefix_bytes = prefix_bytes
        rules = rules.dropna(subset=["verdict", "host"]).select(
            "verdict",
            _lower_ascii(F.col("host")).alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
        )
        self.size, rule_shapes, invalid_verdict = rules.selectExpr(
            "count(*)",
            f"collect_set(array({_label_count_sql('host')}, length(path)))",
            f"min(verdict) FILTER (WHERE verdict NOT IN ('{ALLOW}', '{BLOCK}'))",
        ).first()
        if invalid_verdict is not None:
            raise ValueError(
                f"a verdict must be {ALLOW} or {BLOCK}, not {invalid_verdict!r}"
            )
        self.path_lengths: dict[int, list[int]] = {}
        for label_count, path_length in sorted(rule_shapes):
            self.path_lengths.setdefault(label_count, []).append(path_length)
        self.by_prefix = materialize_sized(
            rules.groupBy(_hash_host_path("host", "path").alias("digest"))
            .agg(F.expr(f"max(int(verdict = '{BLOCK}')) AS blocks"))
            .groupBy(self._prefix())
            .agg(F.expr("collect_list(struct(digest, blocks)) AS rules"))
        )

    def judge(
        self, pages: DataFrame, url: str = "url", key: str = "page_id"
    ) -> DataFrame:
        """Return each row's ``key``, ``host``, ``path``, best matching ``rule`` (null if none) and ``verdict``.

        A null URL, or one without ``://``, has an empty host and path. URLs are never truncated. Every input row
        produces one output row, including duplicates and rows with null keys. Other columns are ignored regardless of
        their names, and empty input produces empty output.
        """
        parsed_urls = pages.select(
            F.col(quoted(key)).alias("key"),
            url_host(quoted(url)).alias("host"),
            url_path(quoted(url)).alias("path"),
            # Salt the grouping key so that duplicate rows are not all shuffled to one task.
            F.spark_partition_id().alias("split"),
        )
        precedence_sql = f"""shiftleft(bigint(length(suffix) + length(start)), {_LENGTH_SHIFT}) + 2L * length(suffix)
                         + get(filter(rules, rule -> rule.digest = digest), 0).blocks"""
        best_matches = (
            self._with_rules(self._expressions(parsed_urls))
            .groupBy(*parsed_urls.columns)
            .agg(
                F.expr(f"max({precedence_sql}) AS best"),
                F.expr("count_if(coalesce(number, 0) = 0) AS copies"),
            )
            .withColumn("host_length", F.expr(f"int(best % {2**_LENGTH_SHIFT} DIV 2)"))
            .withColumn("copy", F.expr("explode(sequence(1, copies))"))
        )
        path_length_sql = f"int(shiftright(best, {_LENGTH_SHIFT})) - host_length"
        return best_matches.selectExpr(
            f"key AS {quoted(key)}",
            "host",
            "path",
            f"nvl2(best, right(host, host_length) || left(path, {path_length_sql}), NULL) AS rule",
            f"CASE best % 2 WHEN 1 THEN '{BLOCK}' WHEN 0 THEN '{ALLOW}' ELSE '{self.default}' END AS verdict",
        )

    def _expressions(self, rows: DataFrame) -> DataFrame:
        """Explode each URL into one row per candidate host ``suffix`` and path prefix (``start``).

        Only shapes (host label count and path length) used by some rule are generated. A URL with no candidates keeps
        one row with a null expression.
        """
        shapes_sql = ", ".join(
            f"({count}, array({str(lengths)[1:-1]}))"
            for count, lengths in self.path_lengths.items()
        )
        expressions_sql = f"""
            flatten(transform(
                filter(CAST(array({shapes_sql}) AS array<struct<labels: int, cuts: array<int>>>), s -> s.labels <= labels),
                s -> transform(filter(s.cuts, cut -> cut <= path_length),
                               cut -> (substring_index(host, '.', -s.labels) AS suffix, left(path, cut) AS start))))
        """
        return (
            rows.selectExpr(
                "*",
                f"{_label_count_sql('host')} AS labels",
                "length(path) AS path_length",
            )
            .selectExpr(
                *rows.columns,
                f"posexplode_outer({expressions_sql}) AS (number, expression)",
            )
            .selectExpr("* EXCEPT (expression)", "expression.*")
            .withColumn("digest", _hash_host_path("suffix", "start"))
            .select("*", self._prefix())
        )

    def _with_rules(self, expressions: DataFrame) -> DataFrame:
        """Left-join the ``rules`` that share each expression's digest prefix.

        A rules table too large to broadcast uses a shuffle join, salted to handle skew from common hosts. If its
        prefixes can still be broadcast, they act as a pre-filter so that only matching expressions are shuffled.
        """
        if self.size <= MAX_BROADCAST_RULES:
            return expressions.join(F.broadcast(self.by_prefix), "prefix", "left")
        if self.size > MAX_BROADCAST_PREFIXES:
            return salted_join(expressions, self.by_prefix, ["prefix"], "left")
        prefixes = F.broadcast(self.by_prefix.select("prefix"))
        matched = salted_join(
            expressions.join(prefixes, "prefix", "left_semi"),
            self.by_prefix,
            ["prefix"],
            "left",
        )
        return matched.unionByName(
            expressions.join(prefixes, "prefix", "left_anti"), allowMissingColumns=True
        )

    def _prefix(self) -> Column:
        return F.expr(
            f"bigint(conv(hex(substring(digest, 1, {self.prefix_bytes})), 16, 10)) AS prefix"
        )


def _hash_host_path(host: str, path: str) -> Column:
    """Hash a host and path with SHA-256. ``?`` is a safe delimiter, as a parsed host or path never contains it."""
    return F.expr(f"unhex(sha2({host} || '?' || {path}, 256))")


def _label_count_sql(host: str) -> str:
    return f"length({host}) - length(replace({host}, '.')) + 1"


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
