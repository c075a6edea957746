"""DuckDB reference queries for baskets, frequent itemsets and association rules."""

from tillhouse.queries.common_sql import SALES_CTE, round_half_up_sql

_TOP_ITEMS_CTE = """
top_items AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, item)::INT AS rank, item, count(*) AS line_count
    FROM sales WHERE home = 'United Kingdom' GROUP BY item QUALIFY rank <= 50
)"""

# Each contents CTE has one row per market, invoice and item. Markets are mined separately.
_ALL_CONTENTS_CTE = """
contents AS (SELECT DISTINCT 0 AS market, invoice_no, item FROM sales WHERE invoice_no IS NOT NULL)"""

HOME_CONTENTS_CTE = f"""{_TOP_ITEMS_CTE},
contents AS (
    SELECT DISTINCT 0 AS market, invoice_no, item FROM sales JOIN top_items USING (item)
    WHERE home = 'United Kingdom' AND invoice_no IS NOT NULL
)"""


def build_mining_ctes(min_count: int = 1) -> str:
    """Build the recursive CTEs that derive ``itemsets`` and ``rules`` from ``contents``."""
    support_predicate = f"freq >= {min_count} AND 50 * freq >= n"
    return f"""
singles AS (
    SELECT *, count(DISTINCT invoice_no) OVER (PARTITION BY market) AS n,
           count(*) OVER (PARTITION BY market, item) AS freq
    FROM contents QUALIFY {support_predicate}
),
occurrences AS (
    SELECT market, invoice_no, [item] AS items, freq, n FROM singles
    UNION ALL
    SELECT * FROM (
        SELECT o.market, o.invoice_no, list_append(o.items, s.item) AS items,
               count(*) OVER (PARTITION BY o.market, o.items, s.item) AS freq, o.n
        FROM occurrences o JOIN singles s
          ON s.market = o.market AND s.invoice_no = o.invoice_no AND s.item > o.items[-1]
    ) WHERE {support_predicate}
),
itemsets AS (SELECT DISTINCT market, items, freq, n FROM occurrences),
splits AS MATERIALIZED (
    SELECT w.market, a.items AS antecedents, w.freq, a.freq AS fa, w.n,
           list_filter(w.items, lambda item: NOT list_contains(a.items, item)) AS consequents
    FROM itemsets w JOIN itemsets a ON a.market = w.market AND list_has_all(w.items, a.items)
),
rules AS (
    SELECT s.*, c.freq AS fc, s.freq / s.n AS support, s.freq / fa AS confidence,
           s.freq / fa / (c.freq / s.n) AS lift
    FROM splits s JOIN itemsets c ON c.market = s.market AND c.items = consequents
    WHERE 10 * s.freq >= 3 * fa
)"""


_BASKETS_CTE = """
baskets AS (
    SELECT invoice_no, list(DISTINCT item ORDER BY item) AS basket,
           min(full_date) <= (SELECT max(full_date) FROM sales) - 90 AS older
    FROM sales WHERE invoice_no IS NOT NULL GROUP BY invoice_no
)"""

_PUBLISHED_RULES_CTE = """
arrays AS (
    SELECT file_name, if(json_valid(content), content, 'null')::JSON AS document FROM rule_files
),
elements AS (
    SELECT file_name, unnest(entries) AS rule, generate_subscripts(entries, 1)::INT AS rule_no
    FROM (SELECT file_name, json_extract(document, '$[*]') AS entries FROM arrays)
),
published AS (
    SELECT file_name, rule_no,
           (rule -> 'antecedents')::VARCHAR[] AS antecedents,
           (rule -> 'consequents')::VARCHAR[] AS consequents,
           (rule ->> 'support')::DOUBLE AS support, (rule ->> 'confidence')::DOUBLE AS confidence,
           (rule ->> 'lift')::DOUBLE AS lift
    FROM elements
)"""

_PAIRS_CTE = f"""{_ALL_CONTENTS_CTE},
counted AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS holders, count(DISTINCT invoice_no) OVER () AS n
    FROM contents
),
pairs AS (
    SELECT a.item, b.item AS companion, a.holders AS fa, b.holders AS fb, a.n, count(*) AS freq
    FROM counted a JOIN counted b ON a.invoice_no = b.invoice_no AND a.item <> b.item GROUP BY ALL
)"""

BASKET_LINES = (
    f"WITH {SALES_CTE} SELECT invoice_no, item FROM sales WHERE home = 'United Kingdom'"
)

TOP_BASKET_ITEMS = f"WITH {SALES_CTE}, {_TOP_ITEMS_CTE} SELECT * FROM top_items"

BASKETS = f"WITH {SALES_CTE}, {_BASKETS_CTE} SELECT invoice_no, basket, len(basket)::INT AS basket_size FROM baskets"

FREQUENT_ITEMSETS = f"""
WITH RECURSIVE {SALES_CTE}, {_ALL_CONTENTS_CTE}, {build_mining_ctes()}
SELECT items AS itemsets, freq, freq / n AS support FROM itemsets
"""

HOME_MARKET_RULES = f"""
WITH RECURSIVE {SALES_CTE}, {HOME_CONTENTS_CTE}, {build_mining_ctes()}
SELECT antecedents, consequents, support, confidence, lift FROM rules
"""

TOP_RULES = f"""
WITH RECURSIVE {SALES_CTE}, {HOME_CONTENTS_CTE}, {build_mining_ctes()}
SELECT row_number() OVER (ORDER BY freq / (fa * fc) DESC, antecedents, consequents)::INT AS rank,
       antecedents, consequents, {round_half_up_sql("freq", "n", 4)} AS support,
       {round_half_up_sql("freq", "fa", 4)} AS confidence, {round_half_up_sql("freq * n", "fa * fc", 4)} AS lift
FROM rules QUALIFY rank <= 20
"""

RULES_WITH_ALL_MEASURES = f"""
WITH RECURSIVE {SALES_CTE}, {_ALL_CONTENTS_CTE}, {build_mining_ctes()}
SELECT antecedents, consequents, a AS antecedent_support, c AS consequent_support,
       support, confidence, lift, support - a * c AS leverage,
       if(freq = fa, 'inf'::DOUBLE, (1 - c) / (1 - confidence)) AS conviction,
       coalesce(leverage / nullif(greatest(support * (1 - a), a * (c - support)), 0), 0) AS zhangs_metric
FROM (SELECT *, fa / n AS a, fc / n AS c FROM rules)
"""

RULES_BY_COUNTRY = f"""
WITH RECURSIVE {SALES_CTE},
markets AS (SELECT *, dense_rank() OVER (ORDER BY home) AS market FROM sales WHERE invoice_no IS NOT NULL),
contents AS (SELECT DISTINCT market, invoice_no, item FROM markets), {build_mining_ctes(min_count=10)}
SELECT home AS country, antecedents, consequents, freq, support, confidence, lift
FROM rules JOIN (SELECT DISTINCT market, home FROM markets) USING (market)
"""

VALIDATED_RULES = f"""
WITH RECURSIVE {SALES_CTE}, {_BASKETS_CTE},
contents AS (SELECT 0 AS market, invoice_no, unnest(basket) AS item FROM baskets WHERE older), {build_mining_ctes()},
tested AS (
    SELECT antecedents, consequents, support, confidence, count(basket) AS later,
           count(*) FILTER (list_has_all(basket, antecedents)) AS triggered,
           count(*) FILTER (list_has_all(basket, antecedents || consequents)) AS fulfilled
    FROM rules LEFT JOIN baskets ON NOT older GROUP BY ALL
)
SELECT antecedents, consequents, support, confidence, fulfilled / nullif(later, 0) AS later_support,
       fulfilled / nullif(triggered, 0) AS later_confidence
FROM tested
"""

PUBLISHED_RULES = f"WITH {_PUBLISHED_RULES_CTE} SELECT * FROM published"

RECHECKED_RULES = f"""
WITH {SALES_CTE}, {_BASKETS_CTE}, {_PUBLISHED_RULES_CTE},
sides AS (
    SELECT DISTINCT list_sort(list_distinct(antecedents)) AS a, list_sort(list_distinct(consequents)) AS c
    FROM published
),
tested AS (
    SELECT a, c, count(basket) AS n, count(*) FILTER (list_has_all(basket, a || c)) AS freq,
           count(*) FILTER (list_has_all(basket, a)) AS fa, count(*) FILTER (list_has_all(basket, c)) AS fc
    FROM sides LEFT JOIN baskets ON true WHERE len(a) > 0 AND len(c) > 0 GROUP BY a, c
)
SELECT a AS antecedents, c AS consequents, freq, freq / nullif(n, 0) AS support,
       freq / nullif(fa, 0) AS confidence, freq * n / nullif(fa * fc, 0) AS lift,
       freq > 0 AND 50 * freq >= n AND 10 * freq >= 3 * fa AS holds
FROM tested
"""

RECOMMENDATIONS = f"""
WITH {SALES_CTE}, {_PUBLISHED_RULES_CTE},
purchases AS (SELECT customer_id, list(DISTINCT item) AS bought FROM sales GROUP BY customer_id),
offers AS (
    SELECT customer_id, bought, unnest(consequents) AS item, confidence
    FROM purchases JOIN published ON list_has_all(bought, list_distinct(antecedents))
    WHERE len(list_distinct(antecedents)) > 0 AND confidence IS NOT NULL
),
best AS (
    SELECT customer_id, item, max(confidence) AS confidence
    FROM offers WHERE NOT list_contains(bought, item) GROUP BY customer_id, item
)
SELECT customer_id::VARCHAR AS customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY confidence DESC, item)::INT AS rank,
       item, confidence
FROM best QUALIFY rank <= 3
"""

BOUGHT_TOGETHER = f"""
WITH {SALES_CTE}, {_PAIRS_CTE}
SELECT item, row_number() OVER (PARTITION BY item ORDER BY freq DESC, companion)::INT AS rank,
       companion, freq, freq / fa AS confidence, freq / fa * n / fb AS lift
FROM pairs WHERE freq >= 2 QUALIFY rank <= 5
"""

AFFINITY_GROUPS = f"""
WITH RECURSIVE {SALES_CTE}, {_PAIRS_CTE},
links AS (
    SELECT item, companion FROM pairs
    WHERE freq >= 5 AND 10 * freq >= 3 * least(fa, fb) AND freq * n > 5 * fa * fb
),
reachable AS (
    SELECT item, item AS other FROM links
    UNION
    SELECT r.item, l.companion FROM reachable r JOIN links l ON l.item = r.other
)
SELECT item, min(other) AS group_item, count(*) AS group_size FROM reachable GROUP BY item
"""
