"""DuckDB reference SQL for ``queries.agents``. Tests compare each query's result with its SQL equivalent."""


def _parse_number_sql(column: str, pattern: str, data_type: str) -> str:
    cleaned = f"replace({column}, ',', '')"
    return f"CASE WHEN regexp_full_match({cleaned}, '{pattern}') THEN try_cast({cleaned} AS {data_type}) END AS {column}"


_PRICE_COLUMNS_SQL = ", ".join(
    _parse_number_sql(f"{kind}_price", r"-?\d+(\.\d+)?", "DOUBLE")
    for kind in ("open", "high", "low", "close")
)

PRICE_HISTORY_LOAD = rf"""
SELECT ticker,
       CASE WHEN regexp_full_match(price_date, '\d\d/\d\d/\d\d\d\d') AND price_date NOT LIKE '%0000'
            THEN try_strptime(price_date, '%m/%d/%Y')::DATE END AS trade_date,
       {_PRICE_COLUMNS_SQL}, {_parse_number_sql("volume", "-?[0-9]+", "BIGINT")}
FROM stock_prices"""

_PRICE_WINDOWS_SQL = f"""
WITH ticks AS (
    SELECT ticker, trade_date, close_price, row_number() OVER w - 1 AS tick,
           coalesce(close_price - lag(close_price) OVER w, 0) AS change
    FROM ({PRICE_HISTORY_LOAD}) WHERE trade_date IS NOT NULL AND close_price IS NOT NULL
    WINDOW w AS (PARTITION BY ticker ORDER BY trade_date, close_price)
)
SELECT ticker, tick, trade_date, close_price, list(close_price) OVER w AS prices, list(change) OVER w AS changes
FROM ticks WINDOW w AS (PARTITION BY ticker ORDER BY tick ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
QUALIFY tick >= 5"""

PRICE_OBSERVATION_WINDOWS = f"SELECT * EXCLUDE close_price FROM ({_PRICE_WINDOWS_SQL})"

TRADING_POLICY_BACKTEST = f"""
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT ticker, tick, close_price AS price, CASE WHEN price > 0 THEN prices[5] > prices[1] END AS buys
    FROM ({_PRICE_WINDOWS_SQL})
), account AS (
    SELECT DISTINCT ticker, 4::BIGINT AS tick, NULL::DOUBLE AS paid, 0::BIGINT AS n_trades,
           0::DOUBLE AS reward, 1::DOUBLE AS profit
    FROM steps
    UNION ALL
    SELECT steps.ticker, steps.tick, CASE WHEN buys THEN coalesce(paid, price) WHEN buys IS NULL THEN paid END,
           n_trades + if(NOT buys AND paid IS NOT NULL, 1, 0),
           reward + coalesce(if(NOT buys, price - paid, 0), 0), profit * coalesce(if(NOT buys, price / paid, 1), 1)
    FROM account JOIN steps ON steps.ticker = account.ticker AND steps.tick = account.tick + 1
)
SELECT ticker, tick - 4 AS n_steps, n_trades, round(reward, 6) AS total_reward, profit AS total_profit,
       paid IS NOT NULL AS holding
FROM account QUALIFY tick = max(tick) OVER (PARTITION BY ticker)"""

EPISODE_RETURNS = """
SELECT user_id AS run_id, ts::DATE AS episode, count(*) AS n_steps,
       sum(if(isfinite(value), value, 0)) AS total_reward
FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL"""

POLICY_SUMMARY = f"""
SELECT run_id, count(*) AS n_episodes, avg(total_reward) AS mean_return, stddev_pop(total_reward) AS std_return
FROM ({EPISODE_RETURNS}) GROUP BY run_id"""

BAND_SCORES = """
SELECT user_id AS run_id, ts::DATE AS episode, count(*) AS n_steps,
       count(*) FILTER (value BETWEEN 37 AND 39) AS n_in_band, 2 * n_in_band - n_steps AS band_score
FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY run_id, episode"""

CHECKPOINT_PROGRESS = """
WITH evaluations AS (
    SELECT user_id AS run_id, value AS score,
           row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id, value) - 1 AS eval_no
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND isfinite(value)
), with_best AS (
    SELECT run_id, eval_no, score, max(score) OVER (PARTITION BY run_id ORDER BY eval_no) AS best_score
    FROM evaluations
)
SELECT *, eval_no = min(eval_no) OVER (PARTITION BY run_id, best_score) AS is_best,
       coalesce(eval_no = min(eval_no) FILTER (score >= 190) OVER (PARTITION BY run_id), false) AS is_stop
FROM with_best"""
