-- An expression: whether the url of the row's `sink_settings` is in an outage at its `report_ts`.
EXISTS (
    FROM outages
    WHERE outages.url = sink_settings.url AND epoch_us(starts_at) <= epoch_us(report_ts)
      AND (ends_at IS NULL OR epoch_us(report_ts) < epoch_us(ends_at))
)
