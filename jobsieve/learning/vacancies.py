"""Record linkage of postings for the same vacancy across job boards, languages and agencies.

No single field is reliable: a repost may be retitled, translated or placed by an agency, and an
agency may reuse one title or description for many vacancies. Pairs are therefore scored following
Fellegi and Sunter ("A theory for record linkage", 1969). Each matching field adds a weight in bits
that grows with the rarity of its value, and two postings match when the total exceeds what chance
would produce for any pair in the dataset. Postings with identical fields share one profile, and
value frequencies are counted over profiles, so reposts do not lower a vacancy's match weights.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    log2,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    transform,
    xxhash64,
)

from jobsieve.analytics.employers import suggest_company_matches
from jobsieve.functions.binding import bind, sql_let
from jobsieve.functions.postings import parse_skill_set, parse_starting_pay
from jobsieve.functions.text import null_if_empty, words
from jobsieve.learning.blocking import (
    select_best_matches,
    find_spanning_matches,
    with_both_sides,
)
from jobsieve.operators.companies import with_name_key
from jobsieve.operators.graph import connected_components, with_component
from jobsieve.operators.skew import ensure_min_parallelism, lookup_join
from jobsieve.session import run_concurrently
from jobsieve.sources.scratch import materialize

# Penalty in bits when a field is present in both postings but the values differ.
MISMATCH_PENALTIES = {
    "employer": 2.0,
    "title": 1.0,
    "skills": 10.0,
    "pay": 6.0,
    "names": 8.0,
}
# Bits required for a match on top of log2(number of profiles).
EVIDENCE_MARGIN_BITS = 4.0
# Proper nouns disagree at a weighted overlap up to NAMES_DISAGREE and fully agree from NAMES_AGREE.
# Their score is capped at NAME_FACTOR times the weight of the rarest shared noun.
NAMES_DISAGREE = 0.5
NAMES_AGREE = 0.75
NAME_FACTOR = 1.5

_LEGAL_FORM = r"[\s,]+(?:sp\. z o\.o\.|s\.a\.|gmbh|ag|ltd\.?|inc\.?|llc)\s*$"
_GENDER_MARKER = r"(?i)\((?:[mfwdkx]/)+[mfwdkx]\)"
_MID_SENTENCE_PROPER_NOUN = r"""\p{Lu}(?<=[\p{L}\p{N},] ["„“]?.)[\p{L}\p{N}]++"""


def match_vacancies(positions: DataFrame, companies: DataFrame) -> DataFrame:
    """Return one row per posting with its ``vacancy_id``, the smallest posting id in its cluster.

    ``matched_id`` and ``evidence_bits`` hold the matched posting and the match score. Both are
    null for a vacancy's first posting.
    """
    postings = materialize(_build_profiles(positions, companies))
    min_id = F.min("position_id").alias("id")
    unique_profiles = materialize(
        postings.groupBy("profile", "traits", "names").agg(min_id)
    )
    num_profiles = max(unique_profiles.count(), 1)
    threshold = math.log2(num_profiles) + EVIDENCE_MARGIN_BITS
    profiles = materialize(_weight_by_rarity(unique_profiles, num_profiles))

    def score_pairs(pairs: DataFrame) -> DataFrame:
        return with_both_sides(pairs, profiles, "weighed").withColumn(
            "similarity", _compute_evidence_bits()
        )

    # Score each profile against itself: even identical values may be too common to match.
    self_pairs = profiles.selectExpr(
        "profile", "id AS match_id", "weighed own", "weighed other"
    )
    self_pairs = self_pairs.select(
        "profile", "match_id", _compute_evidence_bits().alias("similarity")
    )
    duplicates = lookup_join(
        postings.selectExpr("position_id AS id", "profile"), self_pairs, "profile"
    )
    duplicates = duplicates.where(f"match_id < id AND similarity >= {threshold}").drop(
        "profile"
    )
    blocks = materialize(_build_blocking_keys(profiles, threshold))
    edges = find_spanning_matches(blocks, score_pairs, threshold).unionByName(
        materialize(duplicates)
    )

    components = connected_components(edges.selectExpr("id AS a", "match_id AS b"))
    matches = select_best_matches(
        edges.union(edges.select("match_id", "id", "similarity"))
    )
    posting_details = positions.select(
        "position_id", "source_name", "title", "company_name"
    )
    clustered = with_component(posting_details, "position_id", components)
    vacancies = clustered.groupBy("component").agg(
        F.min("position_id").alias("vacancy_id"),
        count("*").alias("vacancy_postings"),
        count_distinct(null_if_empty("source_name")).alias("vacancy_boards"),
    )
    enriched = lookup_join(clustered, vacancies, "component", "inner").drop("component")
    join_condition = expr("position_id = id AND position_id <> vacancy_id")
    return enriched.join(matches, join_condition, "left").selectExpr(
        *enriched.columns,
        "match_id AS matched_id",
        "round(similarity, 1) AS evidence_bits",
    )


def _build_profiles(positions: DataFrame, companies: DataFrame) -> DataFrame:
    """Return each posting's ``names``, hashed ``traits`` (null if missing) and ``profile`` hash."""
    corrections, proper_nouns = run_concurrently(
        positions.sparkSession,
        lambda: materialize(_correct_employer_names(positions, companies)),
        lambda: materialize(_extract_proper_nouns(positions, companies)).hint("merge"),
    )
    postings = with_name_key(ensure_min_parallelism(positions))
    postings = lookup_join(postings, corrections, "name_key").join(
        proper_nouns, "position_id", "left"
    )
    field_values = {
        "employer": words(
            regexp_replace(coalesce("corrected", "name_key"), _LEGAL_FORM, "")
        ),
        "title": sort_array(words(regexp_replace("title", _GENDER_MARKER, ""))),
        "skills": parse_skill_set("key_words"),
        "pay": parse_starting_pay("salary"),
        "names": col("names"),
    }

    def hash_field(field: str) -> Column:
        hash_sql = f"text -> if(text <> '', xxhash64('{field}', text), NULL)"
        return bind(concat_ws("|", field_values[field]), hash_sql)

    hashed = postings.select(
        "position_id",
        "names",
        array(*map(hash_field, MISMATCH_PENALTIES)).alias("traits"),
    )
    return hashed.withColumn("profile", xxhash64("traits"))


def _weight_by_rarity(profiles: DataFrame, num_profiles: int) -> DataFrame:
    """Collect each profile's fields and proper nouns into ``weighed``, with IDF weights in bits."""
    fields = profiles.select(
        "id", "profile", posexplode("traits").alias("trait", "value")
    )
    nouns = profiles.select("id", "profile", explode("names").alias("name"))
    features = fields.dropna().union(
        nouns.selectExpr("id", "profile", "NULL", "xxhash64(name)")
    )
    weights = features.groupBy("value").agg(
        log2(num_profiles / count("*")).alias("bits")
    )
    return (
        lookup_join(features, weights.hint("merge"), "value")
        .groupBy("id", "profile")
        .agg(expr("""struct(
                    map_from_entries(collect_list(struct(trait, struct(value, bits)))
                        FILTER (WHERE trait IS NOT NULL)) AS traits,
                    sort_array(collect_list(struct(bits, value))
                        FILTER (WHERE trait IS NULL), false) AS names) AS weighed"""))
    )


def _compute_evidence_bits() -> Column:
    """Compute the match score in bits between the ``own`` and ``other`` profiles."""
    *exact_fields, (noun_idx, noun_penalty) = enumerate(MISMATCH_PENALTIES.values())
    terms = [
        f"""CASE own.traits[{i}].value = other.traits[{i}].value
            WHEN true THEN own.traits[{i}].bits WHEN false THEN -{penalty} END"""
        for i, penalty in exact_fields
    ]
    max_weight = (
        f"greatest({_name_weight_sql('own.names')}, {_name_weight_sql('other.names')})"
    )
    excess_overlap = (
        f"try_divide({_name_weight_sql('common')}, {max_weight}) - {NAMES_DISAGREE}"
    )
    agreement = (
        f"least(greatest(({excess_overlap}) / {NAMES_AGREE - NAMES_DISAGREE}, 0), 1)"
    )
    noun_set_bits = f"own.traits[{noun_idx}].bits, other.traits[{noun_idx}].bits"
    max_score = f"least({noun_set_bits}, {NAME_FACTOR} * array_max(common.bits))"
    common = "array_intersect(own.names, other.names)"
    noun_score = sql_let(
        "common",
        common,
        f"{agreement} * ({max_score} + {noun_penalty}) - {noun_penalty}",
    )
    terms.append(
        f"if(size(own.names) > 0 AND size(other.names) > 0, {noun_score}, NULL)"
    )
    return expr(" + ".join(f"coalesce({term}, 0)" for term in terms))


def _name_weight_sql(nouns_expr: str) -> str:
    """Return SQL summing squared noun weights, so a rare project name outweighs common tools."""
    return f"aggregate({nouns_expr}.bits, 0D, (total, bits) -> total + bits * bits)"


def _correct_employer_names(positions: DataFrame, companies: DataFrame) -> DataFrame:
    canonical = with_name_key(companies).selectExpr(
        "company_id", "name_key AS corrected"
    )
    suggested = lookup_join(
        suggest_company_matches(positions, companies), canonical, "company_id"
    )
    return suggested.where("length(name_key) > 4 * distance").select(
        "name_key", "corrected"
    )


def _extract_proper_nouns(positions: DataFrame, companies: DataFrame) -> DataFrame:
    """Extract the proper nouns in each description, such as project, town or tool names.

    Proper nouns survive translation and rewording. Employer names are excluded because agencies
    omit them.
    """
    nouns = regexp_extract_all("description", lit(_MID_SENTENCE_PROPER_NOUN), 0)
    mentions = materialize(
        ensure_min_parallelism(positions).select(
            "position_id",
            explode(array_distinct(transform(nouns, lower))).alias("word"),
        )
    )
    employers = (
        positions.select("company_name")
        .union(companies.select("company_name"))
        .distinct()
    )
    employer_words = employers.select(
        explode(words("company_name")).alias("word")
    ).distinct()
    filtered = lookup_join(mentions, employer_words, "word", "left_anti")
    return filtered.groupBy("position_id").agg(
        sort_array(collect_list("word")).alias("names")
    )


def _build_blocking_keys(profiles: DataFrame, threshold: float) -> DataFrame:
    """Build a key per minimal field set that can reach ``threshold``, alone or with one noun.

    Every matching pair shares a blocking key: if proper nouns add to its score, the rarest shared
    noun is in the top half, by weight, of each side's nouns.
    """
    *exact_fields, noun_idx = range(len(MISMATCH_PENALTIES))

    def mask_fields(attr: str, default: str) -> list[str]:
        return [
            f"if(getbit(mask, {i}) = 1, traits[{i}].{attr}, {default})"
            for i in exact_fields
        ]

    top_nouns = f"""aggregate(
        names,
        struct(0 AS taken, {1 - NAMES_DISAGREE}D * {_name_weight_sql("names")} AS room),
        (half, name) -> struct(
            half.taken + int(half.room >= 0) AS taken, half.room - name.bits * name.bits AS room),
        half -> slice(names, 1, half.taken))"""
    noun_score = f"if(name IS NULL, NULL, least(traits[{noun_idx}].bits, {NAME_FACTOR} * name.bits))"
    total_bits = " + ".join([*mask_fields("bits", "0"), "coalesce(by_name, 0)"])
    min_bits = f"least({', '.join(mask_fields('bits', 'NULL'))})"
    # A noun's score depends on the other profile, so keys with a noun also use larger field sets.
    is_minimal = f"{total_bits} - coalesce(by_name, {min_bits}) < {threshold}"
    return (
        profiles.select("id", "weighed.*")
        .selectExpr("id", "traits", f"explode(array_append({top_nouns}, NULL)) AS name")
        .selectExpr(
            "*",
            f"{noun_score} AS by_name",
            f"explode(sequence(0, {2 ** len(exact_fields) - 1})) mask",
        )
        .where(f"{total_bits} >= {threshold} AND {is_minimal}")
        .selectExpr(
            "id",
            f"xxhash64({', '.join(mask_fields('value', 'NULL'))}, name.value) AS block",
        )
    )
