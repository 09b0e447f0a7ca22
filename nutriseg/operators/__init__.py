"""DataFrame operators: features, clustering, words, ordered scans."""
