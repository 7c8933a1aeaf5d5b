SELECT section, period, label, value FROM report_figures WHERE corpus = 'stored'
