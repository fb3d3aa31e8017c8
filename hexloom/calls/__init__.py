"""Internal call analytics: call trees, native transfers, failures, gas usage, proxies and deployers."""
