"""Cleaning rules for ad campaign report rows."""

from studyloom.functions.text import title_case
from studyloom.operators.cleaning import ColumnRule, TableRules
from studyloom.operators.imputation import Mean, Mode

MAX_LABEL_LENGTH = 150

# Only SQL nulls count as missing, and values are not trimmed. Title-casing lets deduplication
# merge rows that differ only in case.
CAMPAIGNS = TableRules(
    distinct=True,
    columns=(
        ColumnRule("ad_account_name", max_length=MAX_LABEL_LENGTH),
        ColumnRule(
            "campaign_name",
            title_case,
            fill=Mode(finish=title_case),
            max_length=MAX_LABEL_LENGTH,
        ),
        ColumnRule("delivery_status", title_case, max_length=MAX_LABEL_LENGTH),
        ColumnRule("delivery_level", title_case, max_length=MAX_LABEL_LENGTH),
        ColumnRule("result_type", title_case, max_length=MAX_LABEL_LENGTH),
        ColumnRule("outbound_clicks", fill=Mean()),
        ColumnRule("landing_page_views", fill=Mean()),
        ColumnRule("cpc", fill=Mean(scale=2)),
    ),
)
