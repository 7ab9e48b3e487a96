"""Management hierarchy: depth below the top and span of control.

A hierarchy is a set of links ``child -> parent`` (an id may have several
parents; cycles and self-links occur in raw data).  Paths are followed by
doubling: after round k every id knows where 2^k links lead, so a hierarchy
twenty levels deep takes five rounds, not twenty.

Every round is one written table in the shared scratch folder, which keeps
lineage short: a lost executor costs one round.  Both sides of each join are
read from storage, so adaptive execution can split the rows of a manager with
very many reports; totals per manager are summed in every task first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.session import new_workdir


def hierarchy_links(df: DataFrame, child: str, parent: str) -> DataFrame:
    """Distinct ``(child, parent)`` links of rows with a non-NULL child id; parent may be NULL."""
    return df.where(F.col(child).isNotNull()).select(
        F.col(child).alias("child"), F.col(parent).alias("parent")
    ).distinct()


def _stored(df: DataFrame, label: str) -> DataFrame:
    path = new_workdir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hierarchy_depth(links: DataFrame) -> DataFrame:
    """Shortest number of links from every id to a root; NULL if no root is reachable.

    Roots are ids with a NULL parent.  Output: ``(id, depth)``.
    """
    links = _stored(links, "hierarchy-links")
    depth = F.when(F.max(F.col("parent").isNull()), F.lit(0))
    ups = F.collect_set("parent")
    state = links.groupBy(F.col("child").alias("id")).agg(depth.alias("depth"), ups.alias("ups"))
    state = _stored(state, "hierarchy-depth")
    known, reach = 0, 1
    while True:
        resolved = state.where("depth IS NOT NULL").count()
        if resolved == known:
            break
        known = resolved
        # An open id has no path shorter than ``reach``; its ``ups`` are that many links away.
        above = state.select(F.col("id").alias("up"), F.col("depth").alias("up_depth"), F.col("ups").alias("up_ups"))
        opened = state.where("depth IS NULL").select("id", F.explode("ups").alias("up")).join(above, "up")
        moved = opened.groupBy("id").agg(
            (F.min("up_depth") + reach).alias("depth"),
            F.array_distinct(F.flatten(F.collect_set(F.when(F.col("up_depth").isNull(), F.col("up_ups"))))).alias("ups"),
        )
        state = _stored(state.where("depth IS NOT NULL").unionByName(moved), "hierarchy-depth")
        reach *= 2
    ids = links.select(F.col("child").alias("id")).distinct()
    return ids.join(state.where("depth IS NOT NULL"), "id", "left").select("id", F.col("depth").cast("int"))


def _parents(edges: DataFrame) -> DataFrame:
    """Per child the number of its parents, ``n``, and one of them, ``up``."""
    return edges.groupBy(F.col("child").alias("id")).agg(F.count(F.lit(1)).alias("n"), F.min("parent").alias("up"))


def _look_up(state: DataFrame) -> DataFrame:
    """Chains of ``_chain_sizes`` with ``next``, ``up_least`` and ``up_done`` of the id each has been followed to.

    Chains past their end have none. They stay out of the join, where their NULL
    keys would all meet in one task.
    """
    above = state.select(
        F.col("id").alias("up"), F.col("up").alias("next"), F.col("least").alias("up_least"), F.col("done").alias("up_done")
    )
    followed = state.where("up IS NOT NULL").join(above, "up", "left")
    return followed.unionByName(state.where("up IS NULL"), allowMissingColumns=True)


def _chain_sizes(edges: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """Team sizes where every id has one chain of managers: ``(id, size, done, up, least)``.

    ``size`` counts the id and all below it.  ``done`` holds for ids whose chain
    ends at the top without passing an id of several managers or a cycle; only
    their sizes are meant to be used.  ``heads`` names ids at the top that stand
    for several: ``(id, members)``.  ``up`` is where the id's chain has been followed
    to, or NULL past its end, and ``least`` the smallest id before that place.
    """
    parents = _parents(edges)
    tops = edges.select(F.col("parent").alias("id"))
    size = F.lit(1).cast("long")
    if heads is not None:
        tops = tops.unionByName(heads.select("id"))
    tops = tops.distinct().join(parents, "id", "left_anti")
    state = parents.where("n = 1").select("id", "up").unionByName(tops.withColumn("up", F.lit(None).cast("long")))
    if heads is not None:
        state, size = state.join(heads, "id", "left"), F.coalesce("members", size)
    state = state.select("id", "up", F.col("id").alias("least"), size.alias("size"), F.col("up").isNull().alias("done"))
    state = _stored(state, "team-sizes")
    known = -1
    while True:
        resolved = state.where("done").count()
        if resolved == known:
            return state
        known = resolved
        # Teams whose head is as many links below as all have been followed so far.
        joining = state.where("up IS NOT NULL").groupBy(F.col("up").alias("id")).agg(F.sum("size").alias("more"))
        state = _stored(
            _look_up(state).join(joining, "id", "left").select(
                "id",
                F.col("next").alias("up"),
                F.least("least", "up_least").alias("least"),
                (F.col("size") + F.coalesce("more", F.lit(0))).alias("size"),
                (F.col("done") | F.coalesce("up_done", F.lit(False))).alias("done"),
            ),
            "team-sizes",
        )


def _cycle_members(chains: DataFrame) -> DataFrame:
    """Ids on cycles of ids with one parent each, with their cycle's smallest id: ``(id, head)``.

    ``chains`` are those of ``_chain_sizes`` that have not ended. All are followed
    on, twice as far each round; ids whose path ends drop out. Once a round loses no
    id, no place that paths lead to and finds no smaller id on the way, the places
    left are the cycles.
    """
    state, known = chains.select("id", "up", "least"), None
    while True:
        seen = state.agg(F.count("id"), F.count_distinct("up"), F.sum(F.col("least").cast("decimal(38,0)"))).first()
        if seen == known or seen[0] == 0:
            places = state.select(F.col("up").alias("id")).distinct()
            return state.join(places, "id", "left_semi").select("id", F.col("least").alias("head"))
        known = seen
        onward = state.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("least").alias("up_least"))
        moved = state.join(onward, "up").select("id", F.col("next").alias("up"), F.least("least", "up_least").alias("least"))
        state = _stored(moved, "manager-cycles")


def reachability(edges: DataFrame) -> DataFrame:
    """All distinct ``(child, parent)`` pairs joined by one or more of the links ``edges``, cycles included."""
    pairs, known = _stored(edges.select("child", "parent").distinct(), "reachable"), -1
    while (found := pairs.count()) != known:
        known = found
        onward = pairs.select(F.col("child").alias("via"), F.col("parent").alias("next"))
        longer = pairs.join(onward, pairs["parent"] == onward["via"]).select("child", F.col("next").alias("parent"))
        pairs = _stored(pairs.unionByName(longer).distinct(), "reachable")
    return pairs


def span_of_control(links: DataFrame) -> DataFrame:
    """Per manager: distinct direct reports and distinct direct-or-indirect reports.

    A manager is never its own report, even inside a cycle; ids without
    reports do not appear.  Team sizes add up along single chains of managers.
    A cycle of ids with one manager each counts as one id at the top.  Pairs of
    report and manager are listed only for ids below an id of several managers
    and for that id, where sums could count someone twice.
    """
    edges = _stored(links.where("parent IS NOT NULL AND child != parent").select("child", "parent"), "manager-links")
    chains = _chain_sizes(edges)
    sizes = chains.where("done").select("id", "size")
    tangled = _stored(edges.join(sizes.select(F.col("id").alias("child")), "child", "left_anti"), "tangled-links")
    members = _stored(_cycle_members(chains.where("up IS NOT NULL AND NOT done")), "cycle-members")
    if not members.isEmpty():
        heads = members.groupBy(F.col("head").alias("id")).agg(F.count(F.lit(1)).alias("members"))
        below = _merge(tangled, members)
        found = _chain_sizes(below, heads).where("done").select("id", "size").join(sizes, "id", "left_anti")
        sizes = sizes.unionByName(found)
        tangled = _stored(below.join(found.select(F.col("id").alias("child")), "child", "left_anti"), "tangled-links")
    direct = edges.groupBy(F.col("parent").alias("manager_id")).agg(F.count(F.lit(1)).alias("direct_reports"))
    heads = members.select(F.col("id").alias("manager_id"), "head")
    direct = direct.join(heads, "manager_id", "left").withColumn("id", F.coalesce("head", "manager_id"))
    everyone = F.coalesce(F.col("size") - 1, F.lit(0)) + F.coalesce("listed", F.lit(0))
    return direct.join(sizes, "id", "left").join(_listed(_merge(edges, members), tangled), "id", "left").select(
        "manager_id", F.col("direct_reports").cast("bigint"), everyone.cast("bigint").alias("all_reports")
    )


def _merge(edges: DataFrame, members: DataFrame) -> DataFrame:
    """The distinct links between ids once every cycle is one id, its head."""
    for end in ("child", "parent"):
        heads = members.select(F.col("id").alias(end), "head")
        edges = edges.join(heads, end, "left").withColumn(end, F.coalesce("head", end)).drop("head")
    return edges.where("child != parent").select("child", "parent").distinct()


def _listed(edges: DataFrame, tangled: DataFrame) -> DataFrame:
    """Per id the number of children in ``tangled`` that any links lead up to it: ``(id, listed)``."""
    if tangled.isEmpty():
        return tangled.select(F.col("parent").alias("id"), F.lit(0).cast("long").alias("listed"))
    # Managers further up, whose own chains are plain, belong to the same paths.
    edges, needed = _stored(edges, "merged-links"), tangled
    frontier = tangled.select(F.col("parent").alias("child")).distinct().join(tangled.select("child"), "child", "left_anti")
    while True:
        step = _stored(edges.join(frontier, "child", "left_semi").join(needed, ["child", "parent"], "left_anti"), "links-above")
        if step.isEmpty():
            break
        needed = needed.unionByName(step)
        frontier = step.select(F.col("parent").alias("child")).distinct()
    starts = tangled.select("child").distinct()
    pairs = reachability(needed).where("child != parent").join(starts, "child", "left_semi")
    return pairs.groupBy(F.col("parent").alias("id")).agg(F.count(F.lit(1)).alias("listed"))
