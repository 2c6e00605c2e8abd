WITH updates AS {{identified_updates}}, ticks AS {{five_second_ticks}}
FROM {{series_states}}
