"""Linking schedules to construction sites.

A project reaches its site through the organisation: an organisation unit is
linked to projects by the unit-project bridge, and a site unit's name, with
every ``-1`` removed, is the code of a site in the site master. Projects must
also be known to the project register. The four inputs are dimension-sized, so
the project-to-site map is built first and joined to the large schedule tables
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gantry.functions.keys import normalize_key_of
from gantry.functions.text import clean_site_code


def normalized_units(org_unit: DataFrame, suffix: str = "-1") -> DataFrame:
    """Units with 64-bit keys, integer sort order and the site code their name stands for."""
    return org_unit.select(
        normalize_key_of(org_unit, "obs_code").alias("obs_code"),
        normalize_key_of(org_unit, "upper_obs_code").alias("upper_obs_code"),
        normalize_key_of(org_unit, "number_seq").cast("int").alias("number_seq"),
        F.col("obs_name"),
        clean_site_code(F.col("obs_name"), suffix).alias("site_key"),
    )


def normalized_links(org_project: DataFrame) -> DataFrame:
    """Bridge rows with raw columns and their normalised keys."""
    return org_project.select(
        F.col("obs_code"),
        F.col("project_code"),
        F.col("wbs_code"),
        normalize_key_of(org_project, "obs_code").alias("obs_key"),
        normalize_key_of(org_project, "project_code").alias("project_key"),
        normalize_key_of(org_project, "wbs_code").alias("wbs_key"),
    )


def key_normalization(org_project: DataFrame) -> DataFrame:
    """One row per distinct bridge row with its normalised keys and whether it can be linked."""
    links = normalized_links(org_project.distinct())
    return links.withColumn("valid", F.col("obs_key").isNotNull() & F.col("project_key").isNotNull())


def child_org_units(units: DataFrame) -> DataFrame:
    """Units that have a parent (top-level division units are not sites)."""
    return units.filter(F.col("upper_obs_code").isNotNull())


def named_sites(site: DataFrame) -> DataFrame:
    """Sites with a name; a nameless site cannot appear in the report."""
    return site.filter(F.col("site_name").isNotNull()).select("site_code", "site_name")


def org_projects(units: DataFrame, links: DataFrame) -> DataFrame:
    """Units paired with the projects the bridge links them to, by normalised unit key."""
    pairs = links.select(F.col("obs_key").alias("obs_code"), F.col("project_key").alias("project_code"))
    return units.select("obs_code", "site_key").join(pairs, "obs_code", "inner")


def attach_site(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Match the cleaned unit name to a site code exactly; unmatched rows go."""
    return df.join(sites, F.col("site_key") == F.col("site_code"), "inner")


def registered_projects(df: DataFrame, register: DataFrame) -> DataFrame:
    """Keep rows whose project is in the register (a semi-join: the register adds no rows)."""
    return df.join(register.select("project_code"), "project_code", "left_semi")


def site_project_map(
    org_unit: DataFrame, org_project: DataFrame, site: DataFrame, register: DataFrame, suffix: str = "-1"
) -> DataFrame:
    """Distinct ``(obs_code, project_code, site_code)`` with the site's stored name.

    A unit counts when it has a parent; its cleaned name must equal a site code
    exactly; the site must have a name; the project must be registered.
    """
    units = child_org_units(normalized_units(org_unit, suffix))
    pairs = registered_projects(
        attach_site(org_projects(units, normalized_links(org_project)), named_sites(site)), register
    )
    return pairs.select(
        F.col("obs_code"), F.col("project_code"), F.col("site_code"), F.col("site_name")
    ).distinct()


def site_schedule_nodes(hierarchy: DataFrame) -> DataFrame:
    """Every hierarchy row with every map row of its project; nothing is deduplicated.

    ``hierarchy`` is labelled with the rows of the project-to-site map."""
    return hierarchy.select(
        "site_code",
        "site_name",
        "obs_code",
        F.col("project_code").try_cast("bigint").alias("project_code"),
        "id",
        "lv",
        "code",
        "lv1_name",
        "task_code",
        "task_type",
        "target_begin_date",
        "target_end_date",
        "total_float",
        "TF",
    )


def duplicate_site_names(site: DataFrame) -> DataFrame:
    """Site names, exactly as stored, held by two or more distinct site codes."""
    grouped = (
        site.filter(F.col("site_name").isNotNull())
        .groupBy("site_name")
        .agg(F.array_sort(F.collect_set("site_code")).alias("site_codes"))
    )
    return grouped.withColumn("n_sites", F.size("site_codes")).filter(F.col("n_sites") >= 2)


def site_link_gaps(
    org_unit: DataFrame,
    org_project: DataFrame,
    site: DataFrame,
    register: DataFrame,
    wbs: DataFrame,
    suffix: str = "-1",
) -> DataFrame:
    """Every break in the unit -> bridge -> site / register / schedule chain, one row per (kind, key)."""
    units = normalized_units(org_unit, suffix).filter(F.col("upper_obs_code").isNotNull())
    unit_keys = units.select(F.col("site_key").alias("key")).distinct()
    site_codes = site.select(F.col("site_code").alias("key")).distinct()
    unit_without_site = unit_keys.join(site_codes, "key", "left_anti").select(
        F.lit("unit_without_site").alias("kind"), "key"
    )
    site_without_unit = site_codes.join(unit_keys, "key", "left_anti").select(
        F.lit("site_without_unit").alias("kind"), "key"
    )
    links = normalized_links(org_project)
    bad_key = links.filter(F.col("project_key").isNull()).select(
        F.lit("bad_project_key").alias("kind"), F.col("project_code").alias("key")
    )
    projects = links.filter(F.col("project_key").isNotNull()).select(F.col("project_key").alias("project_code")).distinct()
    unregistered = projects.join(register.select("project_code"), "project_code", "left_anti").select(
        F.lit("unregistered_project").alias("kind"), F.col("project_code").cast("string").alias("key")
    )
    unscheduled = projects.join(wbs.select("project_code"), "project_code", "left_anti").select(
        F.lit("project_without_schedule").alias("kind"), F.col("project_code").cast("string").alias("key")
    )
    return (
        unit_without_site.unionByName(site_without_unit)
        .unionByName(bad_key)
        .unionByName(unregistered)
        .unionByName(unscheduled)
        .distinct()
    )
