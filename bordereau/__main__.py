from bordereau.cli import main

main()
