"""Report jobs over the partner tables, the layers and the loaded targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twofold.context import PINNED_CLOCK
from twofold.operators.headers import normalize_headers
from twofold.operators.rows import filter_eligible
from twofold.plans import analytics, approx, eligibility, identity, keys, layers, matching, models, near_names, profiles, runlog, targets
from twofold.sources.tables import A_ORDER, B_ORDER, partner_a, partner_b, read_table, source_a, source_b


def _ab(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return source_a(spark, folder), source_b(spark, folder)


def _final(spark: SparkSession, folder: str) -> DataFrame:
    a, b = _ab(spark, folder)
    return layers.final_layer(a, b, PINNED_CLOCK, a_order=A_ORDER, b_order=B_ORDER)


def _kept_pairs(spark: SparkSession, folder: str) -> DataFrame:
    a, b = _ab(spark, folder)
    r = layers.resolved_pairs(a, b, PINNED_CLOCK, a_order=A_ORDER, b_order=B_ORDER,
                              extra={"B_COUNTRY": F.col("COUNTRY")})
    return filter_eligible(r)


def source_validation_report(spark, folder):
    """Per partner: rows, null and repeated keys, token cells, unusable dates, unknown genders."""
    return profiles.source_validation_report(*_ab(spark, folder))


def column_profile(spark, folder):
    """Nulls, distinct values and text lengths of every column of both partner tables."""
    return profiles.column_profile({"partner_a_users": read_table(spark, folder, "partner_a_users"),
                                    "partner_b_users": read_table(spark, folder, "partner_b_users")})


def gender_spelling_census(spark, folder):
    """Rows and raw spellings behind each gender code, per partner."""
    return profiles.gender_spelling_census(*_ab(spark, folder))


def date_format_census(spark, folder):
    """Birth-date text shapes per partner, and how many of each are real dates."""
    return profiles.date_format_census(*_ab(spark, folder))


def key_overlap_summary(spark, folder):
    """How the partners' user ids overlap: A only, B only, both, null key."""
    return keys.key_overlap_summary(*_ab(spark, folder))


def unmatched_users(spark, folder):
    """Ids known to one partner only."""
    return keys.unmatched_users(*_ab(spark, folder))


def duplicate_key_report(spark, folder):
    """Ids on more than one row of a partner, with their number of distinct versions."""
    return keys.duplicate_key_report(*_ab(spark, folder))


def exact_duplicate_rows(spark, folder):
    """Partner A's distinct rows with their number of copies."""
    return keys.exact_duplicate_rows(read_table(spark, folder, "partner_a_users"))


def latest_record_per_user(spark, folder):
    """Each partner's most recent record per user id."""
    return keys.latest_record_per_user(partner_a(spark, folder), partner_b(spark, folder))


def golden_user_record(spark, folder):
    """One resolved record per user id from both partners' latest records."""
    return keys.golden_user_record(partner_a(spark, folder), partner_b(spark, folder))


def age_band_distribution(spark, folder):
    """FINAL rows and users per age band and gender."""
    return analytics.age_band_distribution(_final(spark, folder))


def final_pairs_per_user(spark, folder):
    """Kept FINAL pairs per user id, with distinct names and e-mails."""
    return analytics.final_pairs_per_user(_final(spark, folder))


def eligible_by_country(spark, folder):
    """Kept FINAL pairs per partner B country."""
    return analytics.eligible_by_country(_kept_pairs(spark, folder))


def users_by_city(spark, folder):
    """RAW partner A rows, users and mean age per city."""
    a, b = _ab(spark, folder)
    raw = layers.raw_layer(a, b, PINNED_CLOCK, a_order=A_ORDER, b_order=B_ORDER, source_col="SOURCE")
    return analytics.users_by_city(raw)


def email_domain_counts(spark, folder):
    """Partner B rows and users per e-mail domain."""
    return analytics.email_domain_counts(source_b(spark, folder))


def invalid_email_report(spark, folder):
    """Partner B rows whose e-mail is present but malformed, with the reason."""
    return analytics.invalid_email_report(source_b(spark, folder))


def conflicting_attributes(spark, folder):
    """Ids whose partners disagree on gender, birth date or name after cleaning."""
    return analytics.conflicting_attributes(*_ab(spark, folder))


def layer_consistency_check(spark, folder):
    """The laws RAW and FINAL must keep, with failing row counts.

    FINAL (the pair join) is read by four checks, so its checked columns are
    persisted while the five check rows are computed, then released; RAW is
    cheap to recompute per check, each reading only the columns it needs.
    The result is those five rows.
    """
    a, b = _ab(spark, folder)
    raw = layers.raw_layer(a, b, PINNED_CLOCK, a_order=A_ORDER, b_order=B_ORDER)
    final = (layers.final_layer(a, b, PINNED_CLOCK, a_order=A_ORDER, b_order=B_ORDER)
             .select("USER_ID", "GENDER", "DOB", "AGE").persist())
    try:
        final.count()
        checks = analytics.layer_consistency_check(raw, final, a, b)
        return spark.createDataFrame(checks.collect(), checks.schema)
    finally:
        final.unpersist()


def final_exclusion_reasons(spark, folder):
    """Why every user id is or is not in FINAL, and the pairs that a bad partner A date cost."""
    return eligibility.exclusion_reasons(*_ab(spark, folder), PINNED_CLOCK, A_ORDER, B_ORDER)


def eligible_users_by_month_end(spark, folder):
    """Matched and eligible users as they stood at each month's end."""
    return eligibility.eligible_by_month(partner_a(spark, folder), partner_b(spark, folder))


def upcoming_eligibility(spark, folder):
    """Matched users aged 18 who turn 19 within the next 30 days."""
    a, b = _ab(spark, folder)
    pairs = layers.resolved_pairs(a, b, PINNED_CLOCK, a_order=A_ORDER, b_order=B_ORDER)
    return analytics.upcoming_eligibility(pairs, PINNED_CLOCK.as_of)


def late_row_report(spark, folder):
    """Extract files that arrived more than a day after they were cut."""
    return analytics.late_row_report(partner_a(spark, folder), partner_b(spark, folder))


def walk_in_account_profile(spark, folder):
    """Heavy user ids of partner A: row share and distinct people behind them."""
    return analytics.walk_in_account_profile(source_a(spark, folder))


def source_file_lineage(spark, folder):
    """Per extract file: rows, rows without key, and kept FINAL pairs it fed."""
    a, b = _ab(spark, folder)
    return analytics.source_file_lineage(a, b, _kept_pairs(spark, folder))


def target_duplicate_rows(spark, folder):
    """Rows of the loaded final target that occur more than once."""
    return targets.target_duplicate_rows(read_table(spark, folder, "final_users_current"))


def target_changed_users(spark, folder):
    """The user ids a new load would insert, delete or change in the final target."""
    current = targets.current_final(read_table(spark, folder, "final_users_current"))
    return targets.target_changed_users(_final(spark, folder), current)


def target_age_check(spark, folder):
    """Rows of the loaded final target whose age does not match their birth date at load time."""
    return targets.target_age_check(read_table(spark, folder, "final_users_current"))


def target_change_summary(spark, folder):
    """Ids a new load would insert, delete, change or leave unchanged in the final target."""
    current = targets.current_final(read_table(spark, folder, "final_users_current"))
    return targets.target_change_summary(_final(spark, folder), current)


def load_log_summary(spark, folder):
    """One row per earlier load run from its stage events."""
    return runlog.load_log_summary(read_table(spark, folder, "load_log"))


def failed_run_report(spark, folder):
    """Failed runs with their failing stage and error, and the next successful run."""
    return runlog.failed_run_report(read_table(spark, folder, "load_log"))


def files_pending_load(spark, folder):
    """Landing files that no successful run has loaded yet."""
    return runlog.files_pending_load(read_table(spark, folder, "load_log"),
                                     read_table(spark, folder, "csv_lines"),
                                     read_table(spark, folder, "workbooks"))


def probable_same_person(spark, folder):
    """Partner B id pairs sharing an e-mail and a name."""
    return identity.probable_same_person(source_b(spark, folder))


def shared_email_households(spark, folder):
    """Partner B e-mail addresses shared by several people."""
    return identity.shared_email_households(source_b(spark, folder))


def identity_clusters(spark, folder):
    """User ids grouped into clusters linked by shared e-mail addresses."""
    return identity.identity_clusters(spark, *_ab(spark, folder))


def approx_distinct_users_by_country(spark, folder):
    """Estimated distinct partner B users per country."""
    return approx.approx_distinct_users_by_country(source_b(spark, folder))


def approx_age_quantiles(spark, folder):
    """Approximate age quartiles and 90th percentile of FINAL users per gender."""
    return approx.approx_age_quantiles(_final(spark, folder))


def approx_source_overlap(spark, folder):
    """Estimated shared and exclusive user ids from one sketch per partner."""
    return approx.approx_source_overlap(*_ab(spark, folder))


def sample_users_for_review(spark, folder):
    """A reproducible sample of up to 100 FINAL users per gender."""
    return approx.stratified_sample(_final(spark, folder), "GENDER", "USER_ID", k=100, seed=20260209)


def gender_from_name_model(spark, folder):
    """Gender predicted from given names, trained on coded names with a held-out fifth."""
    return models.gender_from_name_model(*_ab(spark, folder))



def recover_lost_users(spark, folder):
    """The partner B user behind partner A lines whose id is missing, unknown or shared."""
    return matching.recover_lost_users(partner_a(spark, folder), partner_b(spark, folder))


def match_as_known(spark, folder):
    """The partner B record that was at hand when each partner A line was extracted."""
    return matching.match_as_known(partner_a(spark, folder), partner_b(spark, folder))


def near_name_matches(spark, folder):
    """Users known to one partner only whom the other may know under a different id, by nearly equal names."""
    return near_names.near_name_matches(partner_a(spark, folder), partner_b(spark, folder))


def user_attribute_history(spark, folder):
    """When each partner's record of a user changed in name, gender or birth date."""
    updates = normalize_headers(read_table(spark, folder, "partner_updates"))
    return matching.attribute_history(matching.all_records(partner_a(spark, folder), partner_b(spark, folder), updates))
