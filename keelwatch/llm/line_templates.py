"""Drop boilerplate lines by their templates, with built-in functions only.

As in the log parser Drain (He et al., 2017), a line descends a tree of fixed depth: first by its
number of tokens, then by its leading tokens. Tokens with a digit are variable from the start.
Among the lines of a leaf, a token that many of them have in the same place is constant, and the
rest become ``<*>``. So "Posted by ann in garden on 3 May" and "Posted by bob in travel on 9 May"
share a template. Unlike in Drain, the templates follow from counts and not from the order of lines.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.llm.batches import restore_columns, stash_columns, text_digest
from keelwatch.llm.copy_groups import find_duplicate_groups
from keelwatch.llm.steps import join_lookup, step
from keelwatch.operators.columns import with_pushdown_barrier
from keelwatch.session import releasing_shuffles

WILDCARD = "<*>"

_WHITE_SPACE = r"[ \t\x0B\f\r]+"
_IRREGULAR_SPACING = ("  ", "\t", "\v", "\f", "\r")
_TOKEN_WITH_DIGIT = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"


class TemplateRules(NamedTuple):
    """When lines share a template, and when it counts as boilerplate.

    A template recurs if ``min_documents`` different texts have it. The tree looks at ``depth``
    leading tokens. A token is constant if ``min_documents`` lines, and ``constant_share`` of all
    lines of its leaf, have it there. A line is generalised only if ``similarity`` of its tokens are
    constant. Otherwise it is its own template, so prose is dropped only if it repeats exactly.

    Every line of a text with many near copies recurs too. With ``spare_copies_from``, each of the
    ``copy_groups`` at that threshold counts as one text, so that it can be deduplicated
    whole, as long as it holds together without its boilerplate. This needs a ``doc_id``, and a text
    with no id of its own counts by itself.
    """

    min_documents: int = 10
    depth: int = 2
    constant_share: float = 0.25
    similarity: float = 0.6
    spare_copies_from: float | None = None


def find_recurring_templates(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """What ``drop_template_lines`` drops: each ``template``, and in how many texts it occurs."""
    with releasing_shuffles(docs.sparkSession):
        recurring = _find_recurring(docs, _assign_line_templates(docs, rules), rules)
    return recurring.select("template", "n_documents")


def drop_template_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Remove every line with a recurring template from ``text``, and add ``n_dropped_lines``.

    Lines end at a line feed, and white space between tokens does not matter. The remaining lines
    keep their order and their exact content. Equal texts, and so repeated rows, count as one
    document: having many copies is not boilerplate, and all copies get the same result.

    Every row and column is kept, also if no line is left. Null and empty texts and blank lines
    stay as they are. Lines and texts of any length count. ``n_dropped_lines`` replaces a column of
    that name, and an empty table stays empty.
    """
    with releasing_shuffles(docs.sparkSession):
        lines = _assign_line_templates(docs, rules)
        cleaned = _remove_matching_lines(
            docs, lines, _find_recurring(docs, lines, rules)
        )
    return cleaned.select("*")


def _remove_matching_lines(
    docs: DataFrame, lines: DataFrame, templates: DataFrame
) -> DataFrame:
    recurring = join_lookup(
        lines, templates.select("template"), ["template"], "left_semi"
    )
    dropped = recurring.groupBy("digest").agg(F.collect_set("line_no").alias("dropped"))

    keyed = stash_columns(docs, "text").withColumn("digest", text_digest())
    affected = F.col("dropped").isNotNull()
    marked = join_lookup(keyed, dropped, ["digest"], "left")
    marked = with_pushdown_barrier(
        marked, lines=F.when(affected, F.split("text", "\n"))
    )
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    rest = F.array_join(
        F.transform(kept, lambda line_no: F.get("lines", line_no)), "\n"
    )
    text = F.when(affected, rest).otherwise(F.col("text"))
    return restore_columns(
        marked, docs, text=text, n_dropped_lines=F.zeroifnull(F.array_size("dropped"))
    )


def _find_recurring(
    docs: DataFrame, lines: DataFrame, rules: TemplateRules
) -> DataFrame:
    recurring = _filter_by_min_documents(lines, F.col("digest"), rules)
    if rules.spare_copies_from is None:
        return recurring
    lines = step(
        join_lookup(lines, recurring.select("template"), ["template"], "left_semi")
    ).rows
    return _find_recurring_across_groups(docs, lines, rules)


def _filter_by_min_documents(
    lines: DataFrame, holder: Column, rules: TemplateRules
) -> DataFrame:
    holders = lines.select("template", holder.alias("holder")).distinct()
    counted = holders.groupBy("template").agg(F.count("*").alias("n_documents"))
    return counted.filter(F.col("n_documents") >= rules.min_documents)


def _find_recurring_across_groups(
    docs: DataFrame, lines: DataFrame, rules: TemplateRules
) -> DataFrame:
    """The templates of ``lines`` that still recur if each group of near copies counts once.

    Texts may be near copies only by the boilerplate that they lose. So the groups that hold a
    spared template are compared again without it, until no further template recurs or none of
    these groups loses a line.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"), "text", text_digest().alias("digest")
    )
    recurring = _filter_by_min_documents(lines.limit(0), F.col("digest"), rules)
    spared = lines
    compared = texts
    if lines.isEmpty():
        return recurring
    digests = F.min("digest").alias("digest"), F.max("digest").alias("last")
    named = texts.dropna(subset="doc_id").groupBy("doc_id").agg(*digests)
    named = step(named.filter(F.col("digest") == F.col("last")).drop("last")).rows
    holder = F.coalesce(F.col("component_id").cast("string"), "digest")
    lost = F.col("n_documents").isNotNull()

    while True:
        copies = find_duplicate_groups(
            compared, threshold=rules.spare_copies_from
        ).join(named, "doc_id")
        copies = step(copies.select("digest", "component_id").distinct())
        grouped = join_lookup(spared, copies, ["digest"], "left")
        found = step(_filter_by_min_documents(grouped, holder, rules))
        if not found.n_rows:
            return recurring
        recurring = recurring.union(found.rows)

        marked = step(join_lookup(grouped, found, ["template"], "left")).rows
        groups = marked.dropna(subset="component_id").groupBy("component_id")
        groups = groups.agg(
            F.bool_or(~lost).alias("spares"), F.bool_or(lost).alias("changed")
        )
        sparing = step(groups.filter("spares"), changed=F.count_if("changed"))
        # At first a group may also hang on texts with no id of their own, which now drop out.
        if not (sparing.n_rows if compared is texts else sparing.figures["changed"]):
            return recurring
        members = join_lookup(
            copies.rows, sparing, ["component_id"], "left_semi"
        ).select("digest")
        compared = _remove_matching_lines(
            join_lookup(texts, members, ["digest"], "left_semi"), lines, recurring
        )
        spared = marked.filter(~lost).select(*lines.columns)
        compared = step(compared).rows


def _assign_line_templates(docs: DataFrame, rules: TemplateRules) -> DataFrame:
    """``digest``, ``line_no`` and ``template`` of the lines whose template may recur.

    Leaves are counted first, by their hash alone. Only lines in leaves that are full enough for a
    recurring template are masked, taken apart and shuffled.
    """
    lines = _lines_with_leaves(docs, rules.depth)
    leaves = lines.groupBy("leaf").count().filter(F.col("count") >= rules.min_documents)
    crowded = join_lookup(lines, leaves.select("leaf"), ["leaf"], "left_semi")
    crowded = with_pushdown_barrier(
        crowded, masked=F.regexp_replace("line", _TOKEN_WITH_DIGIT, WILDCARD)
    )
    # A row of bare numbers has nothing in common with another, so it keeps its tokens.
    all_variable = F.trim(F.replace("masked", F.lit(WILDCARD))) == ""
    shape = (
        F.when(all_variable, F.col("line")).otherwise(F.col("masked")).alias("shape")
    )
    crowded = step(crowded.select("digest", "line_no", "leaf", shape)).rows

    shapes = crowded.groupBy("leaf", "shape").agg(
        F.count_distinct("digest").alias("texts")
    )
    shapes = step(shapes.withColumn("shape_id", F.md5("shape"))).rows
    templates = shapes.join(_generalise_shapes(shapes, rules), "shape_id", "left")
    own = F.when(F.col("texts") >= rules.min_documents, F.col("shape"))
    templates = templates.select(
        "shape_id", F.coalesce("template", own).alias("template")
    )
    places = crowded.select("digest", "line_no", F.md5("shape").alias("shape_id"))
    return join_lookup(places, templates.dropna(), ["shape_id"]).drop("shape_id")


def _lines_with_leaves(docs: DataFrame, depth: int) -> DataFrame:
    """All lines but blank ones, with single spaces between their tokens."""
    texts = with_pushdown_barrier(docs.select("text"), digest=text_digest())
    lines = texts.select(
        "digest", F.posexplode(F.split("text", "\n")).alias("line_no", "raw")
    )
    irregular = F.greatest(
        *(F.col("raw").contains(space) for space in _IRREGULAR_SPACING)
    )
    squeezed = F.when(irregular, F.regexp_replace("raw", _WHITE_SPACE, " ")).otherwise(
        F.col("raw")
    )
    lines = (
        with_pushdown_barrier(lines, line=F.trim(squeezed))
        .filter(F.col("line") != "")
        .drop("raw")
    )

    gaps = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" ")))
    leading = F.regexp_replace(
        F.substring_index("line", " ", depth), _TOKEN_WITH_DIGIT, WILDCARD
    )
    return with_pushdown_barrier(lines, leaf=F.xxhash64(gaps, leading))


def _generalise_shapes(shapes: DataFrame, rules: TemplateRules) -> DataFrame:
    """The ``template`` of each ``shape_id`` that has enough constant tokens."""
    shapes = with_pushdown_barrier(shapes, tokens=F.split("shape", " "))
    fields = shapes.select(
        "shape_id",
        "leaf",
        "texts",
        F.size("tokens").alias("n_tokens"),
        F.posexplode("tokens").alias("place", "token"),
    )
    field = ["leaf", "place", "token"]
    support = F.col("support")
    constants = (
        fields.groupBy(*field)
        .agg(F.sum("texts").alias("support"))
        .filter(support >= rules.min_documents)
        .join(shapes.groupBy("leaf").agg(F.sum("texts").alias("in_leaf")), "leaf")
        .filter(support >= rules.constant_share * F.col("in_leaf"))
    )
    kept = F.sort_array(F.collect_list(F.struct("place", "token"))).alias("kept")
    similar = (
        join_lookup(fields, constants.select(*field), field, "left_semi")
        .groupBy("shape_id", "n_tokens")
        .agg(kept)
        .filter(F.size("kept") >= rules.similarity * F.col("n_tokens"))
    )

    def after_its_gap(constant: Column, index: Column) -> Column:
        previous = F.coalesce(F.get("kept", index - 1).place, F.lit(-1))
        gap = F.repeat(F.lit(f"{WILDCARD} "), constant.place - previous - 1)
        return F.concat(gap, constant.token)

    tail = F.repeat(
        F.lit(f" {WILDCARD}"), F.col("n_tokens") - F.element_at("kept", -1).place - 1
    )
    template = F.concat(F.array_join(F.transform("kept", after_its_gap), " "), tail)
    return similar.select("shape_id", template.alias("template"))
