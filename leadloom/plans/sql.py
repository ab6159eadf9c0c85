"""SQL expressions, subqueries and CTEs shared by the plans' queries."""

from __future__ import annotations

CELLS = "name, age, marital_status, has_children, owns_property, has_business"
RESULT_FIELDS = "client_name, recommended_instruments, rationale, urgency_flag"
STAGES = "('Prospecting', 'Engaging', 'Won', 'Lost')"
STAGE_ORDER = "(VALUES (1, 'Prospecting'), (2, 'Engaging'), (3, 'Won'), (4, 'Lost')) AS stages(position, deal_stage)"
PRODUCT_KEY = "lower(replace(product, ' ', ''))"
CLOSE_MONTH = "strftime(close_date, '%Y-%m')"
IS_CLOSED = "deal_stage IN ('Won', 'Lost')"
WINS = "count(*) FILTER (deal_stage = 'Won')"
WON_REVENUE = (
    "coalesce(sum(close_value) FILTER (deal_stage = 'Won'), 0)::DECIMAL(28, 2)"
)
WON_DAYS = "avg(close_date - engage_date) FILTER (deal_stage = 'Won')"


def trim_sql(expr: str) -> str:
    """Build an expression that strips leading and trailing whitespace from ``expr``."""
    return rf"regexp_replace({expr}, '^[\t-\r ]+|[\t-\r ]+$', '', 'g')"


def parse_flag_sql(column: str) -> str:
    """Build an expression that parses a string flag column as a boolean."""
    return f"coalesce(lower({trim_sql(column)}) NOT IN ('', 'false', 'f', 'no', 'n', '0'), false)"


def round_sql(expr: str) -> str:
    """Build an expression that rounds ``expr`` to one decimal place, half to even."""
    return f"round_even(({expr}) * 10, 0) / 10"


def rounded_percent_sql(numerator: str, denominator: str) -> str:
    """Build an expression for ``numerator`` as a percentage of ``denominator``, rounded to one decimal place."""
    return round_sql(f"({numerator})::DOUBLE / nullif({denominator}, 0)::DOUBLE * 100")


ENRICHED = f"""
catalogue AS (SELECT {PRODUCT_KEY} AS product_key, product AS product_name, series, sales_price FROM products),
enriched AS (
    SELECT deals.*, regional_office, series, close_date - engage_date AS days_to_close, {CLOSE_MONTH} AS close_month
    FROM deals
    LEFT JOIN sales_teams USING (sales_agent)
    LEFT JOIN catalogue ON product_key = {PRODUCT_KEY}
)"""

AGE = r"try_cast(regexp_extract(age, '^[\t-\r ]*([+-]?[0-9]+)', 1) AS INTEGER)"
URGENCY = """CASE
    WHEN age >= 65 OR has_business THEN 'High'
    WHEN age >= 45 OR age IS NULL OR (marital_status = 'Married' AND owns_property) THEN 'Medium'
    ELSE 'Low' END"""

FEED_ITEMS = "(SELECT DISTINCT * FROM intake_feed)"
LATEST_SWEEP = "(SELECT * FROM intake_sweeps WHERE swept_at = (SELECT max(swept_at) FROM intake_sweeps))"
READINGS = f"""(
    SELECT 'feed' AS origin, item_id, row_number, polled_at AS read_at, {CELLS} FROM intake_feed
    UNION ALL
    SELECT 'sweep', item_id, row_number, swept_at, {CELLS} FROM intake_sweeps
)"""


def profiles_sql(source: str) -> str:
    """Build a subquery that parses the age and flag columns of ``source``."""
    flags = ", ".join(
        f"{parse_flag_sql(col)} AS {col}"
        for col in ("has_children", "owns_property", "has_business")
    )
    return f"(SELECT * REPLACE ({AGE} AS age, {flags}) FROM {source})"


def triage_sql(source: str) -> str:
    """Build a subquery that cleans ``source`` and applies the default triage rules."""
    return f"""(
    SELECT *, coalesce(name, '') AS client_name, {URGENCY} AS urgency_flag,
        flatten([
            if(age >= 65 OR NOT (owns_property OR has_business), ['Last Will and Testament'], []),
            if(owns_property OR has_business, ['Revocable Living Trust', 'Pour-Over Will'], []),
            ['Healthcare Directive (Living Will)', 'Durable Power of Attorney (Financial)',
             'Healthcare Power of Attorney', 'Beneficiary Designations Review'],
            if(has_business, ['Business Succession Plan'], []),
            if(has_children AND marital_status <> 'Married', ['Guardianship Designation'], [])
        ]) AS recommended_instruments
    FROM {profiles_sql(source)}
)"""


PROMPT = f"'Client Profile to Analyze:' || chr(10) || to_json(struct_pack(row_number, {CELLS}))"

# DuckDB's JSON parser accepts trailing commas, NaN and duplicate keys, so separate checks reject them.
VALIDATED_REPLIES = rf"""
parsed_replies AS (
    SELECT * EXCLUDE (body),
        CASE WHEN json_valid(body) AND NOT regexp_matches(
            regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}}]|nan|inf'
        ) THEN body END AS document
    FROM (SELECT DISTINCT *, {trim_sql("raw_response")} AS body FROM model_replies)
),
repeating_a_key AS (
    SELECT DISTINCT reply_id, true AS repeats_key FROM parsed_replies, json_tree(document) AS node
    GROUP BY reply_id, node.parent, node.key HAVING count(*) > 1
),
judged_replies AS (
    SELECT *, CASE
        WHEN document IS NULL OR repeats_key THEN ['not_json']
        WHEN json_type(document) <> 'OBJECT' THEN ['not_object']
        ELSE flatten([
            if(json_type(document, '$.client_name') = 'VARCHAR', [], ['client_name']),
            if(json_type(document, '$.recommended_instruments') = 'ARRAY'
               AND list_has_all(['VARCHAR'], json_type(document, '$.recommended_instruments[*]')),
               [], ['recommended_instruments']),
            if(json_type(document, '$.rationale') = 'VARCHAR', [], ['rationale']),
            if((document ->> '$.urgency_flag') IN ('High', 'Medium', 'Low'), [], ['urgency_flag'])
        ]) END AS errors,
        len(errors) = 0 AS is_valid,
        if(is_valid, document, NULL) AS result
    FROM parsed_replies LEFT JOIN repeating_a_key USING (reply_id)
),
replies AS (
    SELECT * EXCLUDE (document, repeats_key, result),
        result ->> '$.client_name' AS client_name,
        result ->> '$.recommended_instruments[*]' AS recommended_instruments,
        result ->> '$.rationale' AS rationale,
        result ->> '$.urgency_flag' AS urgency_flag
    FROM judged_replies
),
calls AS (FROM replies QUALIFY reply_id = min(reply_id) OVER (PARTITION BY item_id, attempt)),
answers AS (
    FROM replies WHERE is_valid QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY attempt, reply_id) = 1
)"""
