"""DataFrame operators: panels, charts, payloads, features, requests and the model-call log."""
