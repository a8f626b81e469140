-- However the stream is cut, it ends in the windows of the whole topic.
-- uses: arrival_window_metrics
SELECT * FROM arrival_window_metrics
