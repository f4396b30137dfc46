from cardwarden.cli import main

main()
