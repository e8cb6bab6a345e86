"""Reference DuckDB SQL for ``queries.pairs``. Tests compare each query's result with its SQL equivalent."""


def _english_text_sql(text_col: str) -> str:
    translation_expr = f"string_split(trim(en_{text_col}, '[]{{}}'), ''': ')[2]"
    return f"""coalesce(trim({translation_expr}, '''"'), {text_col}) AS en_{text_col}"""


PREPARE_PAIRS = f"""
SELECT pair_id, dataset, {_english_text_sql("premise")}, {_english_text_sql("hypothesis")}, label
FROM sentence_pairs LEFT JOIN pair_translations USING (pair_id)"""

PAIRS_AWAITING_TRANSLATION = """
SELECT pair_id, lang_abv, premise, hypothesis FROM sentence_pairs ANTI JOIN pair_translations USING (pair_id)
WHERE coalesce(lang_abv <> 'en', lang_name <> 'English')"""
