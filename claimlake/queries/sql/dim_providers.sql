SELECT DISTINCT md5(npi::VARCHAR) AS provider_key, npi AS provider_npi FROM roles
