SELECT
    strftime(make_timestamp(t_ms * 1000), '%Y-%m-%dT%H:%M:%S.%fZ') AS received_iso,
    CAST(coalesce(len(payload), 0) AS INT) AS n_ticks,
    coalesce(
        array_to_string(
            [coalesce(tick.symbol, 'None') || ':' || coalesce(tick.close, 'None')
                FOR tick IN payload[:3]],
            ', '
        ),
        ''
    ) AS preview
FROM tick_envelopes
