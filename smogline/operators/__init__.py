"""DataFrame-to-DataFrame operators over readings and catalogues."""
