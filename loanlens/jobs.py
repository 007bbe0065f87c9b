"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

A job reads ``<source>/<table>.parquet`` with the declared schemas, runs one
report with its default parameters and returns the result DataFrame without
collecting it.  Jobs that write (report tables, snapshots, exports) put their
files in a fresh folder under the session's shared checkpoint folder and
return a DataFrame that reads what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.plans import (
    anonymous,
    card_blocks,
    card_lookup,
    cards,
    daily_close,
    demographics,
    districts,
    economy,
    expiry_tables,
    exports,
    exposure,
    history,
    households,
    ledger,
    limits,
    patterns,
    portfolio,
    quality,
    rates,
    reconcile,
    risk,
    roll_rates,
    schedule,
    screening,
    snapshots,
    survival,
    trailing,
    upkeep,
    uptake,
)
from loanlens.schema import DISTRICT_ECONOMY, TRANS
from loanlens.session import scratch_path
from loanlens.sources.tables import load_tables, read_table, table_path


def _transactions(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, table_path(source, "trans"), "trans", TRANS)


def loan_trends_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Monthly loan count, sum and mean with quarter, year and grand-total rows."""
    return portfolio.loan_trends_rollup(load_tables(spark, source))


def loan_status_counts(spark: SparkSession, source: str) -> DataFrame:
    """Loan rows per status code as stored."""
    return portfolio.loan_status_counts(load_tables(spark, source))


def account_loan_summary(spark: SparkSession, source: str) -> DataFrame:
    """Repaid loan count, sum and mean per account, most active first."""
    return portfolio.account_loan_summary(load_tables(spark, source))


def account_loan_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Per-account repaid totals with global ranks by sum and by count."""
    return portfolio.account_loan_ranking(load_tables(spark, source))


def district_top_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Top 10 accounts by repaid sum in each branch district, ties kept."""
    return portfolio.district_top_accounts(load_tables(spark, source))


def loan_trends_by_region_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Loan count and amount by owner region, district and year, with subtotals."""
    return portfolio.loan_trends_by_region_rollup(load_tables(spark, source))


def repaid_by_gender_all_holders(spark: SparkSession, source: str) -> DataFrame:
    """Repaid amount by the gender of every account holder."""
    return reconcile.repaid_by_gender_all_holders(load_tables(spark, source))


def reconcile_all_holders(spark: SparkSession, source: str) -> DataFrame:
    """Control total of the all-holder gender totals against the loan table."""
    return reconcile.reconcile_all_holders(load_tables(spark, source))


def holders_per_account(spark: SparkSession, source: str) -> DataFrame:
    """Client links per account, most first."""
    return reconcile.holders_per_account(load_tables(spark, source))


def account_holders(spark: SparkSession, source: str) -> DataFrame:
    """All client links of account 1095."""
    return reconcile.account_holders(load_tables(spark, source))


def repaid_by_gender_owners(spark: SparkSession, source: str) -> DataFrame:
    """Repaid amount by the gender of account owners only."""
    return reconcile.repaid_by_gender_owners(load_tables(spark, source))


def reconcile_owners(spark: SparkSession, source: str) -> DataFrame:
    """Control total of the owner gender totals against the loan table."""
    return reconcile.reconcile_owners(load_tables(spark, source))


def repayment_control_report(spark: SparkSession, source: str) -> DataFrame:
    """Both control totals and the counts that explain them."""
    return reconcile.repayment_control_report(load_tables(spark, source))


def stage_result(spark: SparkSession, source: str) -> DataFrame:
    """The gender-age profile staged as a snapshot and read back."""
    return reconcile.stage_result(load_tables(spark, source))


def restage_result(spark: SparkSession, source: str) -> DataFrame:
    """Owner totals staged under a name that first held all-holder totals."""
    return reconcile.restage_result(load_tables(spark, source))


def gender_age_profile(spark: SparkSession, source: str) -> DataFrame:
    """Repaid amount and count per owner gender and age."""
    return demographics.gender_age_profile(load_tables(spark, source))


def gender_summary(spark: SparkSession, source: str) -> DataFrame:
    """Unweighted mean age group and loan count per owner gender."""
    return demographics.gender_summary(load_tables(spark, source))


def client_birth_years(spark: SparkSession, source: str) -> DataFrame:
    """Birth year of every client."""
    return demographics.client_birth_years(load_tables(spark, source))


def client_average_age(spark: SparkSession, source: str) -> DataFrame:
    """Mean age of all clients as of 2021."""
    return demographics.client_average_age(load_tables(spark, source))


def district_loan_summary(spark: SparkSession, source: str) -> DataFrame:
    """Repaid loans per owner's home district, largest first."""
    return districts.district_loan_summary(load_tables(spark, source))


def district_loan_share(spark: SparkSession, source: str) -> DataFrame:
    """Each district's share of the repaid total."""
    return districts.district_loan_share(load_tables(spark, source))


def region_loan_share(spark: SparkSession, source: str) -> DataFrame:
    """Each region's share of the repaid total."""
    return districts.region_loan_share(load_tables(spark, source))


def district_distinct_borrowers(spark: SparkSession, source: str) -> DataFrame:
    """Distinct repaying owners per home district."""
    return districts.district_distinct_borrowers(load_tables(spark, source))


def approx_distinct_borrowers_by_district(spark: SparkSession, source: str) -> DataFrame:
    """Approximate distinct repaying owners per district."""
    return districts.approx_distinct_borrowers_by_district(load_tables(spark, source))


def client_screen(spark: SparkSession, source: str) -> DataFrame:
    """Owners born after 1990 with over 5 repaid loans and a balance over 1000."""
    return screening.client_screen(load_tables(spark, source))


def clients_born_after(spark: SparkSession, source: str) -> DataFrame:
    """Clients born after 1990-12-31."""
    return screening.clients_born_after(load_tables(spark, source))


def loans_per_client(spark: SparkSession, source: str) -> DataFrame:
    """Loans of any status per owner, most first."""
    return screening.loans_per_client(load_tables(spark, source))


def client_balances(spark: SparkSession, source: str) -> DataFrame:
    """Owners with a repaid balance over 1000, with both terms."""
    return screening.client_balances(load_tables(spark, source))


def client_screen_relaxed(spark: SparkSession, source: str) -> DataFrame:
    """The client screen with only its balance test."""
    return screening.client_screen_relaxed(load_tables(spark, source))


def screen_condition_counts(spark: SparkSession, source: str) -> DataFrame:
    """Owners passing each screen test alone and together."""
    return screening.screen_condition_counts(load_tables(spark, source))


def card_expirations(spark: SparkSession, source: str) -> DataFrame:
    """Every card with holder, expiry date and region."""
    return cards.card_expirations(load_tables(spark, source))


def cards_expiring_soon(spark: SparkSession, source: str) -> DataFrame:
    """Cards expiring in the week from 2000-01-01."""
    return cards.cards_expiring_soon(load_tables(spark, source))


def expiration_report(spark: SparkSession, source: str) -> DataFrame:
    """Cards expired in the week up to 2000-05-18."""
    return cards.expiration_report(load_tables(spark, source))


def cards_by_region_year(spark: SparkSession, source: str) -> DataFrame:
    """Cards and distinct holders per region and issue year."""
    return cards.cards_by_region_year(load_tables(spark, source))


def card_expiry_volume_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Cards expiring per month and region."""
    return cards.card_expiry_volume_by_month(load_tables(spark, source))


def card_holder_type_counts(spark: SparkSession, source: str) -> DataFrame:
    """Cards per holder type and region."""
    return cards.card_holder_type_counts(load_tables(spark, source))


def borrowers_without_card(spark: SparkSession, source: str) -> DataFrame:
    """Repaying owners without any card."""
    return cards.borrowers_without_card(load_tables(spark, source))


def refresh_expiration_report(spark: SparkSession, source: str) -> DataFrame:
    """Create the expiry report table, refresh it for 2000-05-18 then 2000-07-26, return it."""
    t = load_tables(spark, source)
    return expiry_tables.refresh_calls(spark, t, scratch_path(spark, "cards_at_expiration"))


def refresh_expiration_report_quarantine(spark: SparkSession, source: str) -> DataFrame:
    """As refresh_expiration_report, with rows breaking constraints set aside, not failing."""
    t = load_tables(spark, source)
    return expiry_tables.refresh_calls_with_quarantine(
        spark, t, scratch_path(spark, "cards_at_expiration"), scratch_path(spark, "expiry_quarantine")
    )


def expiration_report_history(spark: SparkSession, source: str) -> DataFrame:
    """Per-date expiry history: 2000-05-18, 2000-07-26 and 2000-05-18 again."""
    t = load_tables(spark, source)
    return expiry_tables.expiration_report_history(spark, t, scratch_path(spark, "expiration_history"))


def expiration_report_backfill(spark: SparkSession, source: str) -> DataFrame:
    """Daily expiry reports for every date of 2000, written by report date."""
    t = load_tables(spark, source)
    return expiry_tables.expiration_report_backfill(spark, t, scratch_path(spark, "expiration_backfill"))


def scan_loan_typed(spark: SparkSession, source: str) -> DataFrame:
    """The loan table with its declared column types."""
    return exports.scan_loan_typed(spark, source)


def load_bank_tables(spark: SparkSession, source: str) -> DataFrame:
    """Check and write the six tables as typed tables; rows written per table."""
    return exports.load_bank_tables(spark, source, scratch_path(spark, "typed_tables"))


def export_csv_roundtrip(spark: SparkSession, source: str) -> DataFrame:
    """The loan-trend report written as CSV and read back with its schema."""
    return exports.export_csv_roundtrip(load_tables(spark, source), scratch_path(spark, "loan_trends_csv"))


def report_csv_exports(spark: SparkSession, source: str) -> DataFrame:
    """The nine published reports written as CSV folders; rows per report."""
    return exports.report_csv_exports(load_tables(spark, source), scratch_path(spark, "report_csv"))


def client_portfolio_table(spark: SparkSession, source: str) -> DataFrame:
    """One wide row per client, written as a table and read back."""
    return exports.client_portfolio_table(load_tables(spark, source), scratch_path(spark, "client_portfolio"))


def bank_integrity_report(spark: SparkSession, source: str) -> DataFrame:
    """Nine integrity counts over the bank tables."""
    return quality.bank_integrity_report(load_tables(spark, source))


def duplicate_loan_rows(spark: SparkSession, source: str) -> DataFrame:
    """Loan numbers stored more than once, with row and version counts."""
    return quality.duplicate_loan_rows(load_tables(spark, source))


def late_loan_rows(spark: SparkSession, source: str) -> DataFrame:
    """Loan rows loaded 30 or more days after their grant day."""
    return quality.late_loan_rows(load_tables(spark, source))


def loan_arrival_lag_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Delay between grant day and arrival of loan rows per load month, with exact percentiles."""
    return quality.loan_arrival_lag_by_month(load_tables(spark, source))


def accounts_without_owner(spark: SparkSession, source: str) -> DataFrame:
    """Accounts with no owner link."""
    return quality.accounts_without_owner(load_tables(spark, source))


def repayment_rate_by_district(spark: SparkSession, source: str) -> DataFrame:
    """Share of loans not repaid per owner's district."""
    return rates.repayment_rate_by_district(load_tables(spark, source))


def district_risk_profile(spark: SparkSession, source: str) -> DataFrame:
    """Not-repaid rate per district beside client, account and loan indicators of that district."""
    return rates.district_risk_profile(load_tables(spark, source))


def repayment_rate_by_group(spark: SparkSession, source: str) -> DataFrame:
    """Share of loans not repaid per owner gender and birth decade."""
    return rates.repayment_rate_by_group(load_tables(spark, source))


def repayment_rate_by_term(spark: SparkSession, source: str) -> DataFrame:
    """Share of loans not repaid per term in months."""
    return rates.repayment_rate_by_term(load_tables(spark, source))


def repayment_rate_by_vintage(spark: SparkSession, source: str) -> DataFrame:
    """Share of loans not repaid per grant year and quarter."""
    return rates.repayment_rate_by_vintage(load_tables(spark, source))


def scheduled_repayments_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Instalments due per calendar month from the current loans, and the part owed by loans not repaid."""
    return schedule.scheduled_repayments_by_month(load_tables(spark, source))


def loan_uptake_by_opening_cohort(spark: SparkSession, source: str) -> DataFrame:
    """Share of accounts per opening year and frequency that borrow, and the mean months to their first loan."""
    return uptake.loan_uptake_by_opening_cohort(load_tables(spark, source))


def approx_loan_amount_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Approximate loan amount quartiles per grant year."""
    return rates.approx_loan_amount_quantiles(load_tables(spark, source))


def approx_heavy_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Accounts holding at least 1% of all loan rows."""
    return rates.approx_heavy_accounts(load_tables(spark, source))


def loan_quarantine(spark: SparkSession, source: str) -> DataFrame:
    """Invalid loan rows with their reason; valid rows go to a clean table."""
    return quality.loan_quarantine(
        load_tables(spark, source), scratch_path(spark, "clean_loan"), scratch_path(spark, "loan_quarantine")
    )


def loan_current_snapshot(spark: SparkSession, source: str) -> DataFrame:
    """The newest row per loan, written as a table and read back."""
    return snapshots.loan_current_snapshot(load_tables(spark, source), scratch_path(spark, "current_loans"))


def loan_status_upsert(spark: SparkSession, source: str) -> DataFrame:
    """Current loans before 1998 with the later rows merged in."""
    return snapshots.loan_status_upsert(load_tables(spark, source), scratch_path(spark, "current_loans"))


def shared_account_households(spark: SparkSession, source: str) -> DataFrame:
    """Households of clients linked through shared accounts."""
    return households.shared_account_households(load_tables(spark, source))


def client_credit_exposure(spark: SparkSession, source: str) -> DataFrame:
    """Principal of running loans per client over every account the client holds."""
    return exposure.client_credit_exposure(load_tables(spark, source))


def repayment_risk_model(spark: SparkSession, source: str) -> DataFrame:
    """Risk scores of held-out loans from a model trained on the others; the model is saved."""
    return risk.repayment_risk_model(load_tables(spark, source), scratch_path(spark, "risk_model"))


def repayment_factor_importance(spark: SparkSession, source: str) -> DataFrame:
    """Loan and owner attributes ranked by information value for non-repayment."""
    return risk.repayment_factor_importance(load_tables(spark, source))


def client_segments(spark: SparkSession, source: str) -> DataFrame:
    """Each client's offer segment by age, gender, region and borrowing."""
    return risk.client_segments(load_tables(spark, source))


def loan_payment_schedule(spark: SparkSession, source: str) -> DataFrame:
    """Expected instalments of every current loan per month."""
    return ledger.loan_payment_schedule(load_tables(spark, source))


def account_balance_history(spark: SparkSession, source: str) -> DataFrame:
    """Month-end balance of every account from its transactions."""
    return ledger.account_balance_history(_transactions(spark, source))


def loan_arrears(spark: SparkSession, source: str) -> DataFrame:
    """What every loan owed and paid by the end of 1999, and since when instalments are missing."""
    return ledger.loan_arrears(load_tables(spark, source), _transactions(spark, source))


def account_history_at_grant(spark: SparkSession, source: str) -> DataFrame:
    """Age, balance and earlier loans of the borrowing account on the day of each grant."""
    return history.account_history_at_grant(load_tables(spark, source), _transactions(spark, source))


def loan_status_history(spark: SparkSession, source: str) -> DataFrame:
    """Status of every loan as periods without gaps."""
    return history.loan_status_history(load_tables(spark, source))


def card_renewals(spark: SparkSession, source: str) -> DataFrame:
    """The next card of every card's holder, and the days between expiry and its issue."""
    return cards.card_renewals(load_tables(spark, source))


def time_to_default(spark: SparkSession, source: str) -> DataFrame:
    """How many loans per region and term last how many months before they default."""
    return survival.time_to_default(load_tables(spark, source), _transactions(spark, source))


def loan_roll_rates(spark: SparkSession, source: str) -> DataFrame:
    """How loans move between statuses from month to month, and where they stand after a year of such months."""
    return roll_rates.loan_roll_rates(load_tables(spark, source))


def debt_while_card_valid(spark: SparkSession, source: str) -> DataFrame:
    """Periods in which a loan was in debt while its borrower held a valid card."""
    return card_blocks.debt_while_card_valid(load_tables(spark, source))


def lending_limit_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Per term and ceiling on the amount: the bad and good loans it would have refused."""
    return limits.lending_limit_backtest(load_tables(spark, source))


def loan_trends_upkeep(spark: SparkSession, source: str) -> DataFrame:
    """Loan trends over current loans, kept up to date month by month from 1998 on."""
    return upkeep.loan_trends_upkeep(load_tables(spark, source), scratch_path(spark, "loan_trends"))


def trailing_year_lending(spark: SparkSession, source: str) -> DataFrame:
    """Borrowers and the typical loan size over the last twelve months, month by month, from stored daily summaries."""
    return trailing.trailing_year_lending(load_tables(spark, source), scratch_path(spark, "daily_lending"))


def repayment_vs_district_economy(spark: SparkSession, source: str) -> DataFrame:
    """Not-repaid rate per district and year beside the rate expected from its population, unemployment and salaries."""
    indicators = read_table(spark, table_path(source, "district_economy"), "district_economy", DISTRICT_ECONOMY)
    return economy.repayment_vs_economy(load_tables(spark, source), indicators, scratch_path(spark, "economy_fit"))


def card_lookup_table(spark: SparkSession, source: str) -> DataFrame:
    """Cards with their holder's district, stored so that a search by issue date or district reads little."""
    return card_lookup.card_lookup_table(load_tables(spark, source), scratch_path(spark, "card_lookup"))


def co_holder_cores(spark: SparkSession, source: str) -> DataFrame:
    """How many others each client shares accounts with, and how tightly they are linked among themselves."""
    return households.co_holder_cores(load_tables(spark, source))


def anonymous_client_extract(spark: SparkSession, source: str) -> DataFrame:
    """Clients with their loans for outside analysts, at least ten alike in age, gender and district."""
    return anonymous.anonymous_client_extract(load_tables(spark, source))


def transaction_patterns_by_outcome(spark: SparkSession, source: str) -> DataFrame:
    """Sequences of account movements in the year before a loan, and their share among repaid and unpaid loans."""
    return patterns.transaction_patterns_by_outcome(load_tables(spark, source), _transactions(spark, source))


def loan_book_daily_close(spark: SparkSession, source: str) -> DataFrame:
    """Closing totals of the loan book for every day on which loan rows arrived."""
    return daily_close.loan_book_daily_close(load_tables(spark, source), scratch_path(spark, "loan_book"))
