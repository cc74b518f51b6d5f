-- The spellings of a missing value, and the formats of readable money, dates and times.
SELECT
    ['', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN',
     'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'] AS missing,
    '[+-]?[0-9]{1,20}(\.[0-9]{1,18})?' AS money_format,
    '[0-9]{4}-[0-9]{2}-[0-9]{2}' AS date_format,
    date_format || '([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?)?' AS time_format
