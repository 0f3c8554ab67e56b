"""Report families as DataFrame-to-DataFrame functions, and the runnable jobs."""
