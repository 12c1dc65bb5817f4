"""Column functions: each takes and returns Spark Columns, so it stays inside codegen."""

from ledgerflow.functions.columns import (
    cast_to_text,
    clean_column_name,
    coalesce_sentinels,
    empty_to_null,
    file_name_suffix,
    flip_debit_sign,
    format_load_message,
    is_fixed_upper,
    mask_account,
    missing_to_null,
    normalize_narration,
)
from ledgerflow.functions.parsing import (
    date_is_valid,
    money_is_valid,
    number_sign_test,
    parse_date,
    parse_money,
)
