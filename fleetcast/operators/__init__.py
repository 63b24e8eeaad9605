"""DataFrame-to-DataFrame steps of the maintenance pipelines.

Operators never create sessions, never collect unbounded data and take key
names, feature names, subsystem and horizon as parameters with the fleet's
defaults.
"""
