"""People who hold several customer ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearhouse.session import written_once

#: Edits that may lie between two spellings of one name.
EDITS = 2


def _cut(length: Column, piece: int) -> Column:
    """Where a piece starts (from 0) when a name of ``length`` is cut into ``EDITS`` + 1 even pieces."""
    return F.floor(length * piece / (EDITS + 1)).cast("int")


def similar_names(names: DataFrame) -> DataFrame:
    """(a, b) of all rows of ``names`` (id, birth, name), different in name, that share a birth date
    and lie at most ``EDITS`` edits apart.

    If a name is cut into one piece more than there are edits, one piece stays whole in the other name. If
    it is piece k, it has moved by k places at most, counted from the start, and by as many places as there
    are pieces behind it, counted from the end. So names are joined by birth date, length, and piece, which
    compares a name with few others, however many people share a birth date.
    """
    length = F.length("name")
    numbers = F.array(*map(F.lit, range(EDITS + 1)))
    rows = names.withColumn("length", length)

    def piece(k: Column, size: Column, start: Column) -> Column:
        return F.substring("name", start + 1, _cut(size, k + 1) - _cut(size, k))

    def key(size: Column, k: Column, start: Column) -> Column:
        # A hash is shorter than what it stands for; names that share one by chance are compared in vain.
        return F.xxhash64(size, k, piece(k, size, start)).alias("key")

    pieces = rows.select(F.col("id").alias("a"), F.col("name").alias("a_name"), "birth", F.explode(
        F.transform(numbers, lambda k: key(F.col("length"), k, _cut(F.col("length"), k)))).alias("key"))
    sizes = F.sequence(F.greatest(F.col("length") - EDITS, F.lit(1)), F.col("length"))
    # A shorter or equally long name is looked for in the longer one.
    tried = rows.select("*", F.explode(sizes).alias("size")).select("*", F.explode(numbers).alias("k"))
    longer, behind = F.col("length") - F.col("size"), EDITS - F.col("k")
    moved = F.sequence(F.greatest(-F.col("k"), longer - behind), F.least(F.col("k"), longer + behind))
    start = _cut(F.col("size"), F.col("k")) + F.col("moved")
    tried = tried.select("*", F.explode(moved).alias("moved")).withColumn("start", start).filter("start >= 0").select(
        F.col("id").alias("b"), F.col("name").alias("b_name"), "birth", key(F.col("size"), F.col("k"), F.col("start")))
    # Spark takes these rows for as few as the names and would send them to every task.
    pairs = pieces.hint("merge").join(tried, ["birth", "key"]).filter("a_name <> b_name")
    return pairs.filter(F.levenshtein("a_name", "b_name", EDITS) >= 0).select("a", "b").distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """(id, group_id) of all ids in ``links`` (a, b); ``group_id`` is the smallest id reachable.

    In each step an id takes the smallest group of its neighbours, and then that group's own group, so
    long chains shorten quickly.
    """
    links = written_once(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    groups = written_once(links.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("group_id")), "groups")
    while True:
        near = links.join(groups, links["b"] == groups["id"]).groupBy("a").agg(F.min("group_id").alias("near"))
        stepped = groups.join(near, groups["id"] == near["a"]).select("id", F.least("group_id", "near").alias("next"), "group_id")
        own = groups.select(F.col("id").alias("next"), F.col("group_id").alias("further"))
        new = written_once(stepped.join(own, "next").select("id", F.least("next", "further").alias("group_id"), F.col("group_id").alias("before")), "groups")
        if new.filter("group_id <> before").isEmpty():
            return groups
        groups = new.drop("before")


def duplicate_customers(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Customers who share a birth date and nearly a name with another one: customer_id, group_id (the
    smallest id of the group) and group_size.

    ``customers`` are cleansed, one row per id; ``demographics`` give the birth dates. Customers with an
    empty first or last name are left out. Customers of exactly one name and birth date are joined to the
    first of them, which alone is compared with others.
    """
    full = customers.filter("cust_id is not null and cust_firstname <> '' and cust_lastname <> ''").select(
        F.col("cust_id").alias("id"), "cust_key", F.lower(F.concat_ws(" ", "cust_firstname", "cust_lastname")).alias("name"))
    births = demographics.filter("bdate is not null").select(F.col("cid").alias("cust_key"), F.col("bdate").alias("birth")).distinct()
    people = written_once(full.join(births, "cust_key").select("id", "birth", "name").distinct(), "people")
    first = written_once(people.groupBy("birth", "name").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")), "names")
    same = people.join(first.filter("n > 1"), ["birth", "name"]).filter("id <> first").select(
        F.col("first").alias("a"), F.col("id").alias("b"))
    alike = similar_names(first.select(F.col("first").alias("id"), "birth", "name"))
    groups = linked_groups(same.unionByName(alike).filter("a <> b"))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select(F.col("id").alias("customer_id"), "group_id", "group_size")
