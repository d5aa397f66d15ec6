"""Table definitions for the dimensions, facts and marts."""

from remitlake.sources.schemas import DENIAL_KEY, LINE_KEY, PAYMENT_KEY
from remitlake.storage.store import Table

DIM_PROVIDERS = Table("dimensions", "dim_providers")
DIM_PAYERS = Table("dimensions", "dim_payers")
DIM_PATIENTS = Table("dimensions", "dim_patients")
DIM_PROCEDURES = Table("dimensions", "dim_procedures")

FCT_CLAIMS = Table("facts", "fct_claims", LINE_KEY)
FCT_DENIALS = Table("facts", "fct_denials", DENIAL_KEY)
FCT_PAYMENTS = Table("facts", "fct_payments", PAYMENT_KEY)
FCT_AGING = Table("facts", "fct_aging")

MART_DENIAL_SUMMARY = Table("marts", "mart_denial_summary")
MART_PAYER_PERFORMANCE = Table("marts", "mart_payer_performance")
MART_REVENUE_KPIS = Table("marts", "mart_revenue_kpis")

DIMENSIONS = (DIM_PROVIDERS, DIM_PAYERS, DIM_PATIENTS, DIM_PROCEDURES)
MERGED_FACTS = (FCT_CLAIMS, FCT_DENIALS, FCT_PAYMENTS)
MARTS = (MART_DENIAL_SUMMARY, MART_PAYER_PERFORMANCE, MART_REVENUE_KPIS)
MODEL_TABLES = (*DIMENSIONS, *MERGED_FACTS, FCT_AGING, *MARTS)
