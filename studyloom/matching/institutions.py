"""Entity resolution for free-text answers, whose spelling variants inflate institution counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.functions.arithmetic import safe_divide
from studyloom.matching import institution_words as words
from studyloom.matching.components import link_within_groups, with_component
from studyloom.matching.spelling import CONTEXT_COLUMNS, group_within_one_edit
from studyloom.operators.filters import keep_not_null
from studyloom.operators.joins import lookup_join
from studyloom.operators.ordering import add_surrogate_key
from studyloom.operators.skew import salted_lookup_join
from studyloom.operators.statistics import most_frequent, sums
from studyloom.sources.scratch import materialize

# Below this length, a single edit is as likely to be a different name as a typo.
MIN_NAME_LENGTH = 10


def institution_name_clusters(profiles: DataFrame) -> DataFrame:
    """Cluster names linked by chains of single-character edits; the most frequent is canonical."""
    with_institution = profiles.filter(F.col("institution") != "")
    name_counts = with_institution.groupBy("institution").agg(
        F.count("*").alias("profiles")
    )
    return _cluster_spellings(name_counts).drop("name_id")


def resolve_institutions(raw_profiles: DataFrame) -> DataFrame:
    """Resolve each distinct raw answer to an ``entity`` and record the match ``method``.

    - ``name``: the answer equals the entity's name, of any length, after normalizing case,
      punctuation and abbreviations.
    - ``typo``: it is linked to that name by single-character edits that leave numbers unchanged.
    - ``mention``: it is a sentence containing the name; the longest matching name is used.
    - ``initials``: it is the acronym, with or without stop words, of a name that has the majority
      of the profiles for that acronym. ``confidence`` is that share, and 1 for the methods above.
    - ``ambiguous``, ``unresolved`` and ``no answer`` have no entity. They mark acronyms without a
      majority, sentences or generic words like "university" without a known name, and placeholders.
    """
    non_null_answers = keep_not_null(raw_profiles, "institution").withColumnRenamed(
        "institution", "answer"
    )
    answers = non_null_answers.groupBy("answer").agg(F.count("*").alias("profiles"))
    answers = materialize(
        answers.withColumn("institution", words.normalize_name(F.col("answer")))
    )
    institution = F.col("institution")
    spellings = (
        answers.filter(~words.is_junk_answer(institution))
        .groupBy(institution)
        .agg(*sums("profiles"))
    )
    spellings = _cluster_spellings(
        spellings.withColumn("numbers", words.extract_numbers(institution)), ["numbers"]
    )
    spellings = materialize(
        spellings.withColumn("is_name", words.is_plausible_name(institution))
    )

    mentions = materialize(_find_mentions(spellings))
    sentence_ids = mentions.select(F.col("sentence_id").alias("name_id"))
    names = materialize(
        spellings.filter("is_name").join(sentence_ids, "name_id", "left_anti")
    )
    resolutions = materialize(_resolve_names(names))
    resolutions = resolutions.unionByName(_resolve_mentions(mentions, resolutions))
    resolutions = materialize(
        resolutions.join(spellings.select("name_id", "institution"), "name_id")
    )

    fallback_method = F.when(words.is_junk_answer(institution), "no answer").otherwise(
        "unresolved"
    )
    return salted_lookup_join(
        answers, resolutions, "institution", ["answer"], "left"
    ).select(
        F.col("answer").alias("institution"),
        "profiles",
        "entity",
        F.coalesce("method", fallback_method).alias("method"),
        "confidence",
    )


def _cluster_spellings(
    name_counts: DataFrame, blocking_keys: Sequence[str] = ()
) -> DataFrame:
    names = add_surrogate_key(name_counts, "name_id")
    eligible_names = names.filter(F.length("institution") >= MIN_NAME_LENGTH)
    keyed_names = eligible_names.withColumn("name", F.struct("name_id", *blocking_keys))
    groups = group_within_one_edit(keyed_names, "name", "institution").select(
        "name.*", *CONTEXT_COLUMNS
    )
    edges = link_within_groups(groups, "name_id", [*CONTEXT_COLUMNS, *blocking_keys])
    members = materialize(with_component(names, "name_id", edges))
    clusters = members.groupBy("component").agg(
        most_frequent(F.col("institution"), "profiles").alias("canonical_name"),
        F.count("*").alias("cluster_names"),
        F.sum("profiles").alias("cluster_profiles"),
    )
    return salted_lookup_join(members, clusters, "component", ["name_id"]).drop(
        "component"
    )


def _resolve_names(names: DataFrame) -> DataFrame:
    """Resolve each name to its canonical spelling, unless it is an acronym of longer names."""
    entity = F.col("canonical_name")
    entities = names.filter((F.col("institution") == entity) & entity.contains(" "))
    expansions = (
        entities.withColumn("initials", F.explode(words.build_acronyms(entity)))
        .groupBy("initials")
        .agg(
            most_frequent(entity, "cluster_profiles").alias("expansion"),
            safe_divide(F.max("cluster_profiles"), F.sum("cluster_profiles")).alias(
                "share"
            ),
        )
    )
    is_full_name = F.isnull("expansion")
    has_majority = F.col("share") > 0.5
    spelling_method = F.when(F.col("institution") == entity, "name").otherwise("typo")
    return lookup_join(names, expansions, {"institution": "initials"}, "left").select(
        "name_id",
        F.when(is_full_name, entity)
        .when(has_majority, F.col("expansion"))
        .alias("entity"),
        F.when(is_full_name, spelling_method)
        .when(has_majority, "initials")
        .otherwise("ambiguous")
        .alias("method"),
        F.when(is_full_name, 1.0)
        .when(has_majority, F.col("share"))
        .alias("confidence"),
    )


def _find_mentions(spellings: DataFrame) -> DataFrame:
    """Match answers written as sentences to the institution names they mention.

    Each name's rarest word is its blocking key, so only answers with that word are searched.
    """
    institution = F.col("institution")
    tokens = spellings.withColumn(
        "word", F.explode(F.array_distinct(words.tokenize(institution)))
    )
    frequencies = materialize(tokens.groupBy("word").count())
    rarest_tokens = (
        salted_lookup_join(tokens.filter("is_name"), frequencies, "word", ["name_id"])
        .groupBy("name_id")
        .agg(F.min(F.struct("count", "word"))["word"].alias("word"))
    )
    sentence_answers = spellings.filter(
        words.count_vocabulary_words(
            (*words.SENTENCE_WORDS, *words.LEADING_PREPOSITIONS), institution
        )
        > 0
    )
    sentences = sentence_answers.select(
        F.col("name_id").alias("sentence_id"), F.struct("*").alias("sentence")
    )
    distinct_tokens = F.array_distinct(words.tokenize(F.col("sentence.institution")))
    sentence_tokens = sentences.select(
        "sentence_id", F.explode(distinct_tokens).alias("word")
    )
    candidate_ids = materialize(
        salted_lookup_join(
            sentence_tokens, materialize(rarest_tokens), "word", ["sentence_id"]
        )
    )
    candidate_pairs = salted_lookup_join(
        candidate_ids, spellings, "name_id", ["sentence_id"]
    ).join(sentences, "sentence_id")
    rank_key = F.struct(
        F.size(words.tokenize(institution)).alias("size"),
        "cluster_profiles",
        institution,
    )
    return candidate_pairs.filter(_is_mention()).select(
        "sentence_id", "name_id", rank_key.alias("rank")
    )


def _is_mention() -> Column:
    """Check that ``sentence`` contains the name and is not another institution's longer name.

    A single sentence word is not enough evidence to merge a more frequent answer into a rare name.
    """
    name, sentence = (
        F.format_string(" %s ", column)
        for column in ("institution", "sentence.institution")
    )
    surrounding_text = F.replace(sentence, name, F.lit(" "))
    prefix = F.left(sentence, F.position(name, sentence))
    follows_preposition = prefix.rlike(
        rf" ({'|'.join(words.LEADING_PREPOSITIONS)})( THE)? \z"
    )
    has_sentence_cue = (
        words.count_vocabulary_words(words.SENTENCE_WORDS, surrounding_text) > 0
    ) | (
        follows_preposition
        & (words.count_vocabulary_words(words.INSTITUTION_TYPES, prefix) == 0)
    )
    has_enough_support = F.col("cluster_profiles") >= F.col("sentence.cluster_profiles")
    is_definite_sentence = ~F.col("sentence.is_name") | (
        has_sentence_cue
        & words.has_only_vocabulary_words(
            (*words.SENTENCE_WORDS, *words.STOP_WORDS), surrounding_text
        )
    )
    # A trailing "I" in a name is a Roman numeral, not a pronoun.
    ends_with_numeral = F.col("sentence.is_name") & sentence.endswith(" I ")
    return (
        sentence.contains(name)
        & ~ends_with_numeral
        & (is_definite_sentence | (has_sentence_cue & has_enough_support))
    )


def _resolve_mentions(mentions: DataFrame, resolutions: DataFrame) -> DataFrame:
    resolved_mentions = salted_lookup_join(
        mentions, keep_not_null(resolutions, "entity"), "name_id", ["sentence_id"]
    )
    best_match = F.max(F.struct("rank", "entity", "confidence"))
    return resolved_mentions.groupBy(F.col("sentence_id").alias("name_id")).agg(
        best_match["entity"].alias("entity"),
        F.lit("mention").alias("method"),
        best_match["confidence"].alias("confidence"),
    )
