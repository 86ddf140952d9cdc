-- Terms shared by the SQL statements of the jobs. A period is year * 12 + month - 1.
WITH rules AS (
    SELECT
        (SELECT string_agg(chr(code::INT), '') FROM range(1, 12289) AS codes(code)
         WHERE regexp_matches(chr(code::INT), '[\t-\r\x1c-\x1f\x85\p{Z}]')) AS white_space,
        ['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
         '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'] AS na_tokens,
        ['JANVIER', 'FEVRIER', 'MARS', 'AVRIL', 'MAI', 'JUIN',
         'JUILLET', 'AOUT', 'SEPTEMBRE', 'OCTOBRE', 'NOVEMBRE', 'DECEMBRE'] AS month_names,
        ['RAISON_SOCIALE', 'SIGLE', 'NIU', 'ACTIVITE_PRINCIPALE', 'REGIME', 'CRI',
         'CENTRE_DE_RATTACHEMENT'] AS expected_headers
),

-- Listings
cleaned_listings AS (
    SELECT
        file_id, row_pos, landed_at, period_year AS year, period_month AS month,
        period_year::INT * 12 + period_month - 1 AS period,
        printf('%04d-%02d', period_year, period_month) AS period_key,
        CASE WHEN list_contains(na_tokens, COLUMNS('^(raison|sigle|niu|activite|regime|cri|centre).*')) THEN ''
             ELSE coalesce(nullif(trim(
                 COLUMNS('^(raison|sigle|niu|activite|regime|cri|centre).*'), white_space), 'nan'), '')
        END AS "\0"
    FROM listings, rules
),
valid AS (SELECT * FROM cleaned_listings WHERE niu != ''),
listed_months AS (
    SELECT *, row_number() OVER (ORDER BY period) AS slot
    FROM (SELECT DISTINCT period, period_key, year, month FROM valid)
),
first_rows AS (
    SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY niu ORDER BY period, file_id, row_pos) = 1
),
last_rows AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY niu ORDER BY period DESC, file_id DESC, row_pos DESC) = 1
),
monthly_rows AS (
    SELECT *, count(*) OVER (PARTITION BY niu, period) AS times_listed FROM valid
    QUALIFY row_number() OVER (PARTITION BY niu, period ORDER BY file_id DESC, row_pos DESC) = 1
),
rebuilt_ids AS (SELECT niu, row_number() OVER (ORDER BY period, file_id, row_pos) - 1 AS niu_id FROM first_rows),
unseen AS (
    SELECT *, (SELECT coalesce(max(niu_id), -1) FROM stored_taxpayers)
              + row_number() OVER (ORDER BY period, file_id, row_pos) AS niu_id
    FROM first_rows ANTI JOIN stored_taxpayers USING (niu)
),
merged_ids AS (SELECT niu, niu_id FROM stored_taxpayers UNION ALL SELECT niu, niu_id FROM unseen),
merged_taxpayers AS (
    WITH versions AS (
        SELECT niu, raison_sociale, sigle, activite_principale, regime, cri, centre_de_rattachement,
            last_seen_year, last_seen_month, 0 AS is_incoming
        FROM stored_taxpayers
        UNION ALL
        SELECT niu, raison_sociale, sigle, activite_principale, regime, cri, centre_de_rattachement, year, month, 1
            FROM last_rows
    ), periods AS (
        SELECT last_seen_year::INT * 12 + last_seen_month - 1 AS period FROM stored_taxpayers
        UNION SELECT period FROM cleaned_listings
    )
    SELECT niu_id, v.* EXCLUDE (is_incoming),
        last_seen_year::INT * 12 + last_seen_month - 1 = (SELECT max(period) FROM periods) AS is_active
    FROM versions v JOIN merged_ids USING (niu)
    QUALIFY row_number() OVER (
        PARTITION BY niu ORDER BY last_seen_year DESC, last_seen_month DESC, is_incoming DESC) = 1
),

-- The published release
loaded_months AS (
    SELECT *, row_number() OVER (ORDER BY period) AS slot, count(*) OVER () AS slots
    FROM (
        SELECT DISTINCT period_year AS year, period_month AS month,
            period_year::INT * 12 + period_month - 1 AS period,
            printf('%04d-%02d', period_year, period_month) AS period_key
        FROM stored_presence
    )
),
present AS (
    SELECT niu_id, m.*, count(*) AS times_listed
    FROM stored_presence JOIN loaded_months m ON period_year = m.year AND period_month = m.month
    GROUP BY ALL
),
spans AS (SELECT niu_id, min(slot) AS first_slot, max(slot) AS last_slot FROM present GROUP BY niu_id),
id_months AS (
    SELECT s.*, m.*, p.niu_id IS NOT NULL AS is_present,
        coalesce(lag(p.niu_id IS NOT NULL) OVER (PARTITION BY s.niu_id ORDER BY m.slot), false) AS was_present
    FROM spans s CROSS JOIN loaded_months m LEFT JOIN present p ON p.niu_id = s.niu_id AND p.slot = m.slot
),
filter_months AS (
    SELECT filter_id, m.* FROM saved_filters JOIN loaded_months m
    ON (from_month IS NULL OR period >= year(from_month) * 12 + month(from_month) - 1)
    AND (to_month IS NULL OR period <= year(to_month) * 12 + month(to_month) - 1)
),
passing AS (
    SELECT filter_id, t.* FROM saved_filters JOIN stored_taxpayers t
    ON (regimes IS NULL OR list_contains(regimes, regime)) AND (cris IS NULL OR list_contains(cris, cri))
),
requests AS (
    SELECT DISTINCT lookup_id, asked_at, on_date,
        CASE WHEN list_contains(na_tokens, niu) THEN ''
             ELSE coalesce(nullif(trim(niu, white_space), 'nan'), '') END AS niu
    FROM lookups, rules
),

-- Files, feeds and portals, for a run on 2026-04-15
snapshot_names AS (
    SELECT * FROM (
        SELECT file_name,
            try_cast(regexp_extract(file_name, '^FICHIER_[A-Za-z]+_([0-9]{4})\.xlsx$', 1) AS SMALLINT) AS year,
            list_position(month_names, upper(split_part(file_name, '_', 2)))::SMALLINT AS month
        FROM (SELECT file_name FROM workbooks UNION SELECT file_name FROM sheets), rules
    ) WHERE year IS NOT NULL AND month IS NOT NULL
),
landed AS (SELECT feed_id, file_name, year, month FROM workbooks JOIN snapshot_names USING (file_name)),
feed_months AS (
    SELECT feed_id, base_uri, period::INT AS period, (period // 12)::SMALLINT AS year,
        (period % 12 + 1)::SMALLINT AS month, month_names[period % 12 + 1] AS month_name,
        'FICHIER_' || month_name || '_' || (period // 12) || '.xlsx' AS file_name
    FROM feeds, rules, range(2021 * 12, 2026 * 12 + 3) AS months(period)
),
candidates AS (
    SELECT feed_id, year, month, priority::INT AS priority,
        base_uri || '/FICHIER' || ['%20', '_', '%20', '_', '%20_', '_%20', '%20_', '_%20'][priority % 8 + 1]
        || CASE WHEN priority < 8 THEN month_name ELSE month_name[1] || lower(month_name[2:]) END
        || ['%20', '%20', '_', '_', '%20', '%20', '_', '_'][priority % 8 + 1] || year || '.xlsx' AS uri
    FROM feed_months, range(16) AS priorities(priority)
),

-- Decoded sheets
sheet_headers AS (
    SELECT sheet_id, file_name, list_transform(headers, lambda h: upper(trim(h, white_space))) AS found
    FROM sheets, rules WHERE headers IS NOT NULL
),
conformed AS (
    SELECT sheet_id, row_pos, year, month,
        len(list_filter(cells, lambda c: NOT list_contains(na_tokens, c))) = 0 AS is_blank,
        list_transform(
            list_transform(expected_headers, lambda name: cells[list_position(found, name)]),
            lambda c: CASE WHEN list_contains(na_tokens, c) THEN ''
                           ELSE coalesce(nullif(trim(c, white_space), 'nan'), '') END
        ) AS seven
    FROM sheet_rows JOIN sheet_headers USING (sheet_id) JOIN snapshot_names USING (file_name), rules
)
