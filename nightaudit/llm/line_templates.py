"""Remove boilerplate lines using template mining, as in log parsers.

A fixed-depth parse tree groups lines by token count, then by each leading token. Tokens containing
a digit, ``@`` or ``/`` are masked as variables up front. Within a leaf, a line keeps the tokens
that most other lines share at the same position, and the rest become ``<*>``:

    Posted by alice on 2026-05-01 in the news     Posted by <*> on <*> in the news

The algorithm uses only counts, so it is independent of line order and no leaf has to fit in a
single task.

A short template must occur in several texts to count as boilerplate. A long line is unlikely to
repeat by chance, so an exact match in a second text is enough.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightaudit.llm.frames import broadcast_if_small, staged, staging
from nightaudit.operators.groups import build_lookup_table

WILDCARD = "<*>"

_LINE_KEYS = ("doc_id", "text_hash", "line_no")
_WHITESPACE_CHARS = " \t\v\f\r"
_VARIABLE_TOKEN = r"(?<!\S)[^\s\d@/]*+[\d@/]\S*+"
_PLAIN_WORD = r"(?<!\S)[^\s\d@/\p{L}]*+\p{L}[^\s\d@/]*+(?!\S)"


@dataclass(frozen=True)
class TemplateTree:
    """Mines line templates with a fixed-depth parse tree.

    ``similarity`` is the fraction of a line's non-leading, unmasked tokens that its template must
    retain. A leaf's tokens are counted in one task, or across all tasks if it has more than
    ``max_leaf_tokens``. Lines longer than ``passage_tokens`` are deduplicated as passages; set it
    to None to match templates only.
    """

    leading_tokens: int = 2
    similarity: float = 0.7
    min_documents: int = 5
    max_leaf_tokens: int = 2_000_000
    passage_tokens: int | None = 50

    def recurring_lines(self, docs: DataFrame) -> DataFrame:
        """Find lines whose ``template`` occurs in at least ``min_documents`` distinct texts.

        Returns ``doc_id``, ``text_hash``, ``line_no`` (zero-based), ``template``, ``texts`` (the
        number of matching texts) and ``is_first`` (whether this text is the first of them by id).
        """
        lines = _explode_lines(docs).filter(F.col("line").rlike(r"\S"))
        lines = lines.withColumn("width", F.size(_tokens("line"))).withColumn(
            "leaf", self._leaf()
        )

        with staging(docs.sparkSession) as stage:
            is_skewed = (F.sum("width") > self.max_leaf_tokens).alias("is_crowded")
            leaves = build_lookup_table(
                lines, ["leaf"], F.count("*").alias("lines"), is_skewed
            )
            leaves = stage(
                leaves.filter(F.col("lines") >= self.min_documents).drop("lines")
            )
            normalized_line = F.array_join(
                _tokens(_mask_variable_tokens(F.col("line"))), " "
            )
            candidates = stage(
                lines.join(broadcast_if_small(leaves), "leaf")
                .withColumn("line", normalized_line)
                .withColumn("form", F.xxhash64("line"))
            )
            distinct_lines = candidates.select(
                "leaf", "is_crowded", "form", "line"
            ).distinct()
            templates = stage(self._templates(distinct_lines))
            matches = candidates.drop("line").join(
                templates.drop("template"), ["leaf", "form"]
            )
            texts = matches.groupBy("leaf", "shape", "text_hash").agg(
                F.min("doc_id").alias("doc_id")
            )
            recurring = build_lookup_table(
                texts,
                ["leaf", "shape"],
                F.count("*").alias("texts"),
                _first_text_hash(),
            ).filter(F.col("texts") >= self.min_documents)
            return staged(
                candidates.drop("line")
                .join(templates.join(recurring, ["leaf", "shape"]), ["leaf", "form"])
                .withColumn("is_first", F.expr("text_hash = first_text"))
                .select(*_LINE_KEYS, "template", "texts", "is_first")
            )

    def drop_recurring(self, docs: DataFrame, keep_first: bool = False) -> DataFrame:
        """Remove :meth:`recurring_lines` and :func:`repeated_passages`; add ``n_dropped_lines``.

        With ``keep_first``, each template is retained in the first text that contains it, so it is
        never removed from the corpus entirely. Exact duplicates of a text count once and get the
        same result; document-level deduplication is a separate step. Blank lines and null texts are
        preserved, and a text may become empty. All rows are returned, including those with null or
        duplicate ids.
        """
        lines = self.recurring_lines(docs)
        if keep_first:
            lines = lines.filter("not is_first")
        if self.passage_tokens is not None:
            lines = lines.select(*_LINE_KEYS).union(
                repeated_passages(docs, self.passage_tokens)
            )
        join_key = F.struct("doc_id", "text_hash").alias("identity")
        lines_to_drop = staged(
            lines.groupBy(join_key).agg(F.collect_set("line_no").alias("drops"))
        )

        keyed_docs = docs.drop("n_dropped_lines").select(
            F.struct("*").alias("row"),
            F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("identity"),
        )
        retained_sql = "transform(array_except(sequence(0, size(lines) - 1), drops), i -> lines[i])"
        cleaned_text = F.when(
            F.isnotnull("drops"), F.array_join(F.expr(retained_sql), "\n")
        )
        return (
            keyed_docs.join(
                broadcast_if_small(lines_to_drop, 2 + F.size("drops")),
                "identity",
                "left",
            )
            .withColumn(
                "lines", F.when(F.isnotnull("drops"), F.split("row.text", "\n"))
            )
            .withColumn(
                "row",
                F.col("row").withField("text", F.coalesce(cleaned_text, "row.text")),
            )
            .selectExpr(
                "row.*", "bigint(coalesce(array_size(drops), 0)) as n_dropped_lines"
            )
        )

    def _leaf(self) -> Column:
        """Hash the line's path through the tree: its token count and masked leading tokens."""
        prefix = F.regexp_extract(
            "line", rf"^(?:\s*+\S++){{0,{self.leading_tokens}}}", 0
        )
        return F.xxhash64("width", _tokens(_mask_variable_tokens(prefix)))

    def _supported(self, distinct_lines: DataFrame) -> DataFrame:
        """Return each line's tokens and their support counts as ``fields``.

        Support is the number of lines in the leaf with the same token at the same position.
        """
        token_keys = ["leaf", "at", "token"]
        columns = [
            "leaf",
            "form",
            F.posexplode(F.split("line", " ")).alias("at", "token"),
        ]
        # Leading tokens and wildcards are already fixed in the template, so their support is null.
        is_maskable = (F.col("at") >= self.leading_tokens) & (
            F.col("token") != WILDCARD
        )
        entry = F.struct(
            "at", F.when(is_maskable, F.col("support")).alias("support"), "token"
        )

        def collect_by_line(tokens: DataFrame) -> DataFrame:
            fields = F.sort_array(F.collect_list(entry)).alias("fields")
            return tokens.groupBy("form", "leaf").agg(fields)

        unskewed = (
            distinct_lines.filter("not is_crowded").repartition("leaf").select(*columns)
        )
        unskewed = unskewed.withColumn(
            "support", F.count("*").over(Window.partitionBy(*token_keys))
        )
        skewed = distinct_lines.filter("is_crowded").select(*columns)
        skewed = skewed.join(
            build_lookup_table(skewed, token_keys, F.count("*").alias("support")),
            token_keys,
        )
        return collect_by_line(unskewed).union(collect_by_line(skewed))

    def _templates(self, distinct_lines: DataFrame) -> DataFrame:
        """Compute the ``template`` and template hash (``shape``) for each distinct line."""
        top_k = F.round(F.size("ranked") * self.similarity).cast("int")
        template = F.zip_with(
            "fields",
            F.array_repeat(
                F.get("ranked", F.greatest(top_k - 1, F.lit(0))), F.size("fields")
            ),
            lambda field, cutoff: F.when(field.support < cutoff, WILDCARD).otherwise(
                field.token
            ),
        )
        return (
            self._supported(distinct_lines)
            .withColumn(
                "ranked", F.sort_array(F.array_compact("fields.support"), False)
            )
            .select("leaf", "form", F.array_join(template, " ").alias("template"))
            .withColumn("shape", F.xxhash64("template"))
        )


def repeated_passages(docs: DataFrame, passage_tokens: int = 50) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``line_no`` for passages also found in an earlier text.

    A passage is a line of more than ``passage_tokens`` tokens, with surrounding whitespace trimmed.
    Texts are ordered by their smallest id, nulls first.
    """
    is_passage = F.col("line").rlike(rf"^(?:\s*+\S++){{{passage_tokens + 1}}}+")
    passage_hash = F.xxhash64(F.btrim("line", F.lit(_WHITESPACE_CHARS))).alias(
        "wording"
    )
    passages = _explode_lines(docs).filter(is_passage).select(*_LINE_KEYS, passage_hash)
    with staging(docs.sparkSession) as stage:
        passages = stage(passages)
        is_shared = (F.min("text_hash") != F.max("text_hash")).alias("is_shared")
        shared = build_lookup_table(
            passages, ["wording"], _first_text_hash(), is_shared
        ).filter("is_shared")
        return staged(
            passages.join(shared, "wording")
            .filter("text_hash != first_text")
            .select(*_LINE_KEYS)
        )


def _explode_lines(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.split("text", "\n").alias("lines"),
    ).select(
        "doc_id", "text_hash", F.posexplode_outer("lines").alias("line_no", "line")
    )


def _first_text_hash() -> Column:
    return F.min(F.struct("doc_id", "text_hash"))["text_hash"].alias("first_text")


def _tokens(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def _mask_variable_tokens(fragment: Column) -> Column:
    """Mask variable tokens in a fragment of ``line``.

    Lines with no plain words, such as rows of numbers, are treated as data and left unmasked.
    """
    masked = F.regexp_replace(fragment, _VARIABLE_TOKEN, WILDCARD)
    return F.when(F.col("line").rlike(_PLAIN_WORD), masked).otherwise(fragment)
