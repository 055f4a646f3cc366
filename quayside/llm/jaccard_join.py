"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

Shingles are ordered by ascending frequency. Two sets can only reach the threshold if their prefixes, a known fraction
of each, share a shingle. Sets with the same size and prefix pass or fail that filter together, so they are collapsed
into a group; group pairs are filtered first, then expanded into member pairs and verified (Bouros, Ge and
Mamoulis, "Spatio-textual similarity joins", 2012).

A shingle that is unique to one set cannot match, so it only counts towards that set's size. This puts near-duplicates
in the same group, and leaves most documents with no prefix at all.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    max_by,
    monotonically_increasing_id,
    posexplode,
    shiftleft,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from quayside.llm.corpus import select_text_columns
from quayside.llm.shingles import FINGERPRINT_COLUMNS, with_shingles
from quayside.llm.workspace import Workspace, look_up
from quayside.operators.graph import connected_components
from quayside.plans.scratch import MaterializedResult

# The prefilter samples this multiple of the fraction of a set that its prefix covers.
_PREFILTER_MARGIN = 1.5
# A token holds a shingle's truncated hash in this many low bits, and its frequency bucket in the high bits.
_HASH_BITS = 57
# A cluster with more connected sets than this is large, and is first filtered as a whole. Does not affect results.
_CROWD = 64


class JaccardJoin:
    """Links documents whose sets of ``words``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A to Z lowercased. A shorter text is a single shingle. Null text and text
    without words yield the empty set, which matches nothing. The threshold is inclusive and is compared using integer
    arithmetic. Each input row produces an output row, so duplicates are preserved. Rows with a null id are dropped,
    other columns are ignored, and empty input produces empty output.

    Both sides of every join on a potentially skewed key are materialized, so that the key can be split across tasks.
    """

    def __init__(self, docs: DataFrame, words: int = 5, threshold: float = 0.8):
        if words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "a join needs a word per shingle, and a threshold above 0 and up to 1"
            )
        self._part, self._whole = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )
        self._space = Workspace(docs.sparkSession, "jaccard")
        self._documents, self._sets = self._screen(
            select_text_columns(docs), words, _PREFILTER_MARGIN * (1 - threshold)
        )
        self._members = self._order_shingles(select_text_columns(docs), words)
        self._prefixes = self._space.save(self._group_prefixes())

    def members(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and its ``representative``, the smallest id with the same set."""
        return self._per_document(
            self._sets.rows.withColumnRenamed("first_id", "representative"),
            "representative",
        )

    def links(self) -> DataFrame:
        """Return all links between distinct sets: representatives ``a`` and ``b``, ``n_common`` and ``similarity``.

        A large group of near-duplicates has very many links. ``components`` avoids computing most of them.
        """
        group_pairs = self._group_pairs(
            self._prefixes.rows, self._prefixes.rows, lit(True)
        )
        members = self._members.rows.select("group", "set")
        candidates = (
            group_pairs.join(members, "group")
            .join(_as_right_side(members), "other_group")
            .filter("set < other_set")
        )
        representatives = self._sets.rows.select("set", "first_id")
        return (
            self._verified(candidates)
            .join(representatives, "set")
            .join(_as_right_side(representatives), "other_set")
            .select(
                least("first_id", "other_first_id").alias("a"),
                greatest("first_id", "other_first_id").alias("b"),
                "n_common",
                expr("n_common / (size + other_size - n_common)").alias("similarity"),
            )
        )

    def components(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the smallest id in its connected component.

        Each group is first compared only with the most central set for each of its prefix tokens, which is linear work
        and connects most of any cluster. The remaining pairs are then checked, skipping those already connected.
        """
        labels = self._space.save(
            self._members.rows.select("set", "group", col("set").alias("label"))
        )
        labels = self._merged(labels, self._central_pairs(labels))
        labels = self._merged(labels, self._unsettled_pairs(labels))
        sets = self._sets.rows.join(labels.rows, "set", "left").withColumn(
            "label", coalesce("label", "set")
        )
        sets = self._space.save(sets.select(*FINGERPRINT_COLUMNS, "label", "first_id"))
        component_ids = self._space.save(
            sets.rows.groupBy("label").agg(F.min("first_id").alias("component_id"))
        )
        return self._per_document(
            look_up(sets, component_ids.rows, ["label"]), "component_id"
        )

    def _per_document(self, sets: DataFrame, column: str) -> DataFrame:
        joined = look_up(
            self._documents,
            sets.select(*FINGERPRINT_COLUMNS, column),
            FINGERPRINT_COLUMNS,
            "left",
        )
        return joined.select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce(column, "doc_id").alias(column),
        )

    def _least_common(self) -> Column:
        """Return the minimum number of shingles a set must share with any match."""
        return expr(f"(size * {self._part} + {self._whole - 1}) div {self._whole}")

    def _enough(self, overlap: Column) -> Column:
        return (
            overlap * (self._whole + self._part)
            >= (col("size") + col("other_size")) * self._part
        )

    def _may_link(self) -> Column:
        """Build the positional filter: from the first shared token on, overlap cannot exceed the shorter suffix."""
        return self._enough(least("rest", "other_rest"))

    def _screen(
        self, docs: DataFrame, words: int, fraction: float
    ) -> tuple[MaterializedResult, MaterializedResult]:
        """Return the document fingerprints, and the distinct sets with an id and a ``may_link`` flag.

        Counting a fraction of the hash space across all documents proves that most sets have too many unique shingles
        to match. Their remaining shingles never need to be shuffled.
        """
        sketches = self._space.save(with_shingles(docs, words, fraction))
        documents = self._space.save(sketches.rows.drop("shingles"))
        unique_counts = (
            sketches.rows.select(explode("shingles").alias("shingle"), "set_key")
            .groupBy("shingle")
            .agg(F.min("set_key").alias("set_key"), F.max("set_key").alias("last_key"))
            .filter("set_key = last_key")
            .groupBy("set_key")
            .agg(count("*").alias("own"))
        )
        sets = (
            documents.rows.filter("size > 0")
            .groupBy(*FINGERPRINT_COLUMNS, "size")
            .agg(F.min("doc_id").alias("first_id"))
        )
        sets_with_ids = sets.join(unique_counts, "set_key", "left").select(
            monotonically_increasing_id().alias("set"),
            *FINGERPRINT_COLUMNS,
            "first_id",
            (col("size") - coalesce("own", lit(0)) >= self._least_common()).alias(
                "may_link"
            ),
        )
        materialized_sets = self._space.save(sets_with_ids)
        self._space.discard(sketches)
        return documents, materialized_sets

    def _order_shingles(self, docs: DataFrame, words: int) -> MaterializedResult:
        """Return sets that have a prefix, with their ``group`` and shared shingles as ``tokens``, rarest first."""
        candidates = self._sets.rows.filter("may_link").selectExpr(
            "first_id AS doc_id", "set", "set_key AS wanted_key"
        )
        shingled = with_shingles(
            docs.join(candidates.hint("shuffle_hash"), "doc_id"), words
        ).filter("set_key = wanted_key")
        sets = self._space.save(shingled.select("set", "size", "shingles"))
        shingles = sets.rows.select("set", "size", explode("shingles").alias("shingle"))
        counts = self._space.save(
            shingles.groupBy("shingle").count().filter("count > 1")
        )
        frequency_bucket = least(floor(2 * log2("count")), lit(63))
        token = shiftleft(frequency_bucket, _HASH_BITS) + col("shingle").bitwiseAND(
            (1 << _HASH_BITS) - 1
        )
        members = self._space.save(
            shingles.join(counts.rows, "shingle")
            .groupBy("set", "size")
            .agg(array_distinct(sort_array(collect_list(token))).alias("tokens"))
            .filter(size("tokens") >= self._least_common())
            .withColumn("group", xxhash64("size", self._prefix()))
        )
        self._space.discard(sets)
        self._space.discard(counts)
        return members

    def _prefix(self) -> Column:
        return F.slice(
            "tokens", 1, (size("tokens") - self._least_common() + 1).cast("int")
        )

    def _group_prefixes(self) -> DataFrame:
        """Return one row per group and prefix ``token``. ``rest`` counts a member's tokens from that position on."""
        groups = self._members.rows.groupBy(
            "group",
            "size",
            size("tokens").alias("n_tokens"),
            self._prefix().alias("prefix"),
        ).agg(F.min("set").alias("leader"))
        exploded = groups.select("*", posexplode("prefix").alias("place", "token"))
        return exploded.select(
            "token", "group", "leader", "size", expr("n_tokens - place AS rest")
        )

    def _meetings(
        self, left: DataFrame, right: DataFrame, condition: Column
    ) -> DataFrame:
        return left.join(
            _as_right_side(right),
            (col("token") == col("other_token")) & self._may_link() & condition,
        )

    def _group_pairs(
        self, left: DataFrame, right: DataFrame, condition: Column
    ) -> DataFrame:
        return (
            self._meetings(left, right, condition)
            .select("group", "other_group")
            .distinct()
        )

    def _central_pairs(self, labels: MaterializedResult) -> DataFrame:
        """For each of a group's prefix tokens, pair its members with the set that has the fewest rarer shingles."""
        prefixes = self._prefixes.rows
        most_central = F.min(
            struct(col("size") - col("rest"), "leader", "size", "rest")
        ).alias("best")
        centres = (
            prefixes.groupBy("token")
            .agg(most_central)
            .select("token", "best.leader", "best.size", "best.rest")
        )
        matches = self._meetings(prefixes, self._space.save(centres).rows, lit(True))
        groups = matches.select(
            "group", col("other_leader").alias("other_set")
        ).distinct()
        return (
            groups.join(labels.rows, "group")
            .filter("set != other_set")
            .withColumn("other_label", col("other_set"))
        )

    def _unsettled_pairs(self, labels: MaterializedResult) -> DataFrame:
        """Return all candidate pairs that pass the filters and have different labels.

        A large cluster within a group is split into its own group. Groups are expanded by label before they are
        expanded by member, so the cost of pairing two large groups depends only on their differently labelled members.
        """
        subgroups = self._space.save(
            labels.rows.groupBy(col("group").alias("whole_group"), "label")
            .agg(count("*").alias("members"))
            .withColumn(
                "group",
                xxhash64("whole_group", when(col("members") > _CROWD, col("label"))),
            )
        ).rows
        regrouped = labels.rows.withColumnRenamed("group", "whole_group").join(
            subgroups, ["whole_group", "label"]
        )
        members = self._space.save(regrouped.select("set", "group", "label")).rows
        pairs = self._rival_pairs(self._rivals(subgroups), members)
        pairs = pairs.selectExpr(
            "least(group, other_group) AS group",
            "greatest(group, other_group) AS other_group",
        )
        labels_differ = expr(
            "label < other_label OR (label > other_label AND group != other_group)"
        )
        subgroup_pairs = (
            pairs.distinct()
            .join(subgroups, "group")
            .join(_as_right_side(subgroups), "other_group")
            .filter(labels_differ)
        )
        return subgroup_pairs.join(members, ["group", "label"]).join(
            _as_right_side(members), ["other_group", "other_label"]
        )

    def _rivals(self, subgroups: DataFrame) -> DataFrame:
        """Return the group prefix rows whose token occurs with multiple labels. Each has its group's ``label``, which
        is null unless all ``members`` share it, and ``leading``, the most frequent label for its token.
        """
        group_labels = subgroups.groupBy("whole_group", "group").agg(
            when(count("*") == 1, F.min("label")).alias("label"),
            F.sum("members").alias("members"),
        )
        labelled = self._prefixes.rows.withColumnRenamed("group", "whole_group").join(
            group_labels, "whole_group"
        )
        prefixes = self._space.save(labelled.drop("whole_group", "leader")).rows
        multi_label_tokens = (
            prefixes.groupBy("token", "label")
            .count()
            .groupBy("token")
            .agg(max_by("label", "count").alias("leading"), count("*").alias("labels"))
            .filter("labels > 1 OR leading IS NULL")
        )
        return self._space.save(
            prefixes.join(self._space.save(multi_label_tokens).rows, "token")
        ).rows

    def _rival_pairs(self, prefixes: DataFrame, members: DataFrame) -> DataFrame:
        """Return the group pairs that may contain a new link.

        For each token, groups whose members all have the most frequent label are never compared with each other.
        Groups in a large cluster are compared only with groups that pass the cluster's overlap bound.
        """
        join_keys = ["token", "label"]
        labels_differ = expr("(label = other_label) IS NOT TRUE")
        is_minority = "(label = leading) IS NOT TRUE"
        large_clusters = self._space.save(
            prefixes.groupBy(*join_keys)
            .agg(
                F.sum("members").alias("members"),
                F.min("size").alias("size"),
                F.max("rest").alias("rest"),
            )
            .filter(col("label").isNotNull() & (col("members") > _CROWD))
        )
        if not large_clusters.size:
            return self._group_pairs(
                prefixes.filter(is_minority), prefixes, labels_differ
            )
        clustered = self._space.save(
            prefixes.join(large_clusters.rows, join_keys, "left_semi")
        ).rows
        remaining = self._space.save(
            prefixes.join(large_clusters.rows, join_keys, "left_anti")
        ).rows
        matches = self._space.save(
            self._meetings(prefixes, large_clusters.rows, labels_differ)
        ).rows
        candidates = matches.join(
            self._within_reach(matches, clustered, members),
            ["group", "other_label"],
            "left_semi",
        )
        candidates = self._space.save(
            candidates.select("group", "size", "rest", "other_token", "other_label")
        ).rows
        cluster_pairs = candidates.join(
            _as_right_side(clustered), ["other_token", "other_label"]
        ).filter(self._may_link())
        return self._group_pairs(
            remaining.filter(is_minority), remaining, labels_differ
        ).union(cluster_pairs.select("group", "other_group"))

    def _within_reach(
        self, matches: DataFrame, clustered: DataFrame, members: DataFrame
    ) -> DataFrame:
        """Return each ``group`` in ``matches`` that may link to a large cluster, with that cluster's ``other_label``.

        A set's overlap with any cluster member is at most its overlap with the union of all members. This bound takes
        linear work, and separates two large clusters that nearly match, such as one article in two sites' templates.
        """
        candidates = self._space.save(
            matches.groupBy("group", "other_label").agg(
                F.min("other_size").alias("other_size")
            )
        ).rows
        sets = self._members.rows.drop("group")
        token = explode("tokens").alias("token")
        cluster_groups = (
            clustered.join(candidates, expr("label = other_label"), "left_semi")
            .select("group")
            .distinct()
        )
        cluster_tokens = (
            members.join(cluster_groups, "group")
            .join(sets, "set")
            .select(col("label").alias("other_label"), token)
        )
        return (
            candidates.join(members, "group")
            .join(sets, "set")
            .select(*candidates.columns, "set", "size", token)
            .join(
                self._space.save(cluster_tokens.distinct()).rows,
                ["other_label", "token"],
                "left_semi",
            )
            .groupBy(*candidates.columns, "set", "size")
            .count()
            .filter(self._enough(col("count")))
            .select("group", "other_label")
            .distinct()
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        sets = self._members.rows.select("set", "size", "tokens")
        overlap = size(array_intersect("tokens", "other_tokens")).cast("long")
        with_overlap = (
            pairs.join(sets, "set")
            .join(_as_right_side(sets), "other_set")
            .withColumn("n_common", overlap)
        )
        return with_overlap.filter(self._enough(col("n_common")))

    def _merged(
        self, labels: MaterializedResult, pairs: DataFrame
    ) -> MaterializedResult:
        """Assign the same label to all sets connected by verified pairs."""
        edges = self._space.save(
            self._verified(pairs).selectExpr("label AS a", "other_label AS b")
        )
        if not edges.size:
            return labels
        components = self._space.save(
            connected_components(edges.rows).withColumnRenamed("node", "label")
        )
        joined = look_up(labels, components.rows, ["label"], "left")
        return self._space.save(
            joined.select("set", "group", coalesce("component", "label").alias("label"))
        )


def _as_right_side(df: DataFrame) -> DataFrame:
    """Prefix every column with ``other_`` for use as the right side of a join."""
    return df.toDF(*(f"other_{name}" for name in df.columns))
