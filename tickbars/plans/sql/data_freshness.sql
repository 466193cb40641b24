SELECT timezone('UTC', max(window_end)) AS latest_window_end FROM minute_bars
