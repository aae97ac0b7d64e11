-- Reassuring words that phishing names put next to a brand.
SELECT unnest([
    'secure', 'security', 'securite', 'login', 'connexion', 'verify', 'verification', 'compte',
    'account', 'espace-client', 'espaceclient', 'support', 'auth', 'banque', 'update', 'confirm'
]) AS word
